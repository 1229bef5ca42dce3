"""Joining facts to the county dimension with a checked broadcast.

The dimension has one row per county, a few thousand rows that do not grow
with the readings.  It is broadcast only after a bounded probe confirms its
size; beyond the limit the join falls back to a shuffled hash or sort-merge
join that adaptive execution can still re-plan at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is sent whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(facts: DataFrame, dim: DataFrame, on: str = "gisjoin", how: str = "inner",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Joins ``facts`` to a keyed dimension, broadcasting it when it is small."""
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return facts.join(side, on=on, how=how)
