"""Joins with small dimension tables.

A dimension is broadcast only after its row count has been checked against a
limit; beyond the limit the join falls back to a shuffled join, so a table that
grows never gets shipped whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``row_limit`` rows, else ``df`` as is.

    The check reads at most ``row_limit + 1`` rows and is remembered on the
    DataFrame, so repeated joins with one dimension count it once.
    """
    fits = getattr(df, "_playlog_fits_broadcast", None)
    if fits is None:
        fits = df.limit(row_limit + 1).count() <= row_limit
        df._playlog_fits_broadcast = fits
    return F.broadcast(df) if fits else df
