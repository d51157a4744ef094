"""Generic operators for keyed, ordered event logs.

Every operator takes the key columns and the order columns as arguments, so it
applies to any event table, not only game logs.  They are expressed with
window functions and aggregates, so Catalyst plans them as partitioned sorts
with no driver involvement; windows whose keys include the same key columns
reuse one hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def running(keys: Sequence, order: Sequence):
    """Frame from a key's first row up to the current row, in ``order``."""
    return (Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def whole(keys: Sequence, order: Sequence):
    """Frame covering every row of a key, in ``order``."""
    return (Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def first_per_key(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """The first row of every key in ``order`` (top-1 per group)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def last_per_key(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """The last row of every key in ``order``: the first with every order column descending."""
    descending = [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    return first_per_key(df, keys, descending)


def row_before_first_match(df: DataFrame, keys: Sequence, order: Sequence, match: Column) -> DataFrame:
    """Per key, the row just before the first row where ``match`` holds.

    When the first match is the key's first row the position wraps to the
    key's last row; a key with no match gives no row.  This is positional
    indexing with wrap-around, which a plain ``lag`` cannot express.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    span = Window.partitionBy(*_cols(keys))
    with_pos = (df.withColumn("_pos", F.row_number().over(w))
                .withColumn("_n", F.count(F.lit(1)).over(span))
                .withColumn("_t", F.min(F.when(match, F.col("_pos"))).over(span)))
    target = F.when(F.col("_t") == 1, F.col("_n")).otherwise(F.col("_t") - 1)
    return with_pos.where(F.col("_t").isNotNull() & (F.col("_pos") == target)).drop("_pos", "_n", "_t")
