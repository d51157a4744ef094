"""Every version of every stored line, with the time it was valid.

Deliveries replace whole game copies.  The history keeps what each of them changed, so
the stored lines, and every report on them, can be had as they stood at any moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.dimension import small_side
from playlog.operators.ordered import running
from playlog.schemas import COPY_KEY, LINE_FIELDS
from playlog.session import stage

HISTORY_COLUMNS = [*COPY_KEY, "seq", "valid_from", "valid_to", *LINE_FIELDS]


def arrival_spans(deliveries: DataFrame) -> DataFrame:
    """One row per delivery of each copy: its source, when it arrived, and when the ones before and after did.

    Of sources that delivered a copy at the same time, the one with the largest ``precedence`` counts.
    """
    arrivals = deliveries.groupBy(*COPY_KEY, "landed_at").agg(F.max("precedence").alias("precedence"))
    order = Window.partitionBy(*COPY_KEY).orderBy("landed_at")
    return arrivals.withColumn("before", F.lag("landed_at").over(order)).withColumn("after", F.lead("landed_at").over(order))


def line_versions(deliveries: DataFrame) -> DataFrame:
    """Versions of every line over all ``deliveries`` (lines with ``landed_at`` and ``precedence``).

    A version lasts while successive deliveries hold the line with equal fields, nulls being equal.
    ``valid_to`` is null for lines of the newest delivery.  Lines are compared per copy and line
    number, so a copy that was delivered very often is spread over many tasks.
    """
    spans = small_side(stage(arrival_spans(deliveries), "arrival-spans"))
    lines = deliveries.join(spans, [*COPY_KEY, "landed_at", "precedence"])
    key = [*COPY_KEY, "seq"]
    order = Window.partitionBy(*key).orderBy("landed_at")
    fields = F.struct(*LINE_FIELDS)
    lasts = F.lag("landed_at").over(order).eqNullSafe(F.col("before")) & F.lag(fields).over(order).eqNullSafe(fields)
    changes = lines.withColumn("_change", F.when(F.col("before").isNotNull() & lasts, 0).otherwise(1))
    versions = changes.withColumn("_version", F.sum("_change").over(running(key, ["landed_at"])))
    return versions.groupBy(*key, "_version").agg(
        F.min("landed_at").alias("valid_from"), F.max_by("after", "landed_at").alias("valid_to"),
        F.first(fields).alias("line")).select(*key, "valid_from", "valid_to", "line.*")


def lines_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The stored lines as they stood at ``moment``: those of each copy's newest delivery until then."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select(*COPY_KEY, "seq", *LINE_FIELDS)
