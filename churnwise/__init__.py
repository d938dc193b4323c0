"""churnwise: member-retention analytics for membership clubs on Apache Spark.

The package turns member snapshots, door scans and membership exports into
churn scores, watchlists priced by the revenue at stake, driver explanations,
club reports and an upload ledger.  Every job is a Spark DataFrame plan keyed
by ``client_id`` so that one run serves any number of clubs.
"""

__version__ = "0.1.0"
