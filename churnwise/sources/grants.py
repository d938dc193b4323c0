"""Site access grants: which clubs each user may see.

Usernames are trimmed and lower-cased, and rows that then share a name pool their clubs.
Client ids are compared exactly.  Passwords are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table


def normal_user(name: Column) -> Column:
    return F.lower(F.trim(name))


def user_clients(grants: DataFrame) -> DataFrame:
    """Distinct (username, client_id) pairs from the grant lists."""
    exploded = grants.select(normal_user(F.col("username")).alias("username"), F.explode("clients").alias("client_id"))
    return exploded.where(F.col("client_id").isNotNull()).distinct()


def read_grants(spark: SparkSession, root: str) -> DataFrame:
    """One row per user and club the user may see."""
    return user_clients(table(spark, root, "access_grants").select("username", "clients"))
