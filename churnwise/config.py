"""Run parameters shared by the audit jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

FEATURES: tuple[str, ...] = (
    "tenure_months",
    "avg_monthly_visits",
    "visits_last_30_days",
    "visits_prev_30_days",
    "contract_type",
    "age",
    "membership_fee",
    "velocity",
)
"""The eight model features, in their fixed order (the order breaks driver ties)."""

LABEL = "churned"
SNAPSHOT = ("client_id", "source_file")
MEMBER_KEY = ("client_id", "source_file", "member_id")
REQUIRED_COLUMNS: tuple[str, ...] = ("member_id", *FEATURES, LABEL)

RISK_TIERS: tuple[str, ...] = ("CRITICAL", "HIGH", "ELEVATED", "MONITOR")
"""Risk tiers, most severe first."""

DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of a retention audit; the defaults are the product's own."""

    threshold: float = 70.0
    save_rate: float = 0.30
    months: int = 12
    test_size: float = 0.20
    seed: int = 42
    top_n_drivers: int = 3
    top_n_macro: int = 5
    folds: int = 5
    min_class_rows: int = 5
    as_of: date = field(default_factory=lambda: DEFAULT_AS_OF.date())
