"""Small tables that every task may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import materialize

BROADCAST_ROWS = 500_000


def light(rows: DataFrame) -> DataFrame:
    """Written rows of a few numbers each, to be sent to every task if at most BROADCAST_ROWS, else left to be shuffled."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
