"""Approximate aggregates: distinct counts, quantiles and frequent items.

All are single aggregations with map-side combining, so a busy team or season
never gathers its raw rows in one task: HyperLogLog++ sketches and quantile
summaries are merged instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_players(shots: DataFrame) -> DataFrame:
    """Estimated distinct scorers per season and team name (HyperLogLog++)."""
    return shots.groupBy("season", "team_name").agg(
        F.approx_count_distinct("player", rsd=DISTINCT_RSD).alias("players"))


def approx_margin_quantiles(finals: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile of final margin per team-season."""
    q = F.percentile_approx("margin", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (finals.groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("games"), q.alias("_q"))
            .select("season", "team", "games",
                    *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p10", "p50", "p90"])]))


def frequent_players(named: DataFrame, share: float = 0.01) -> DataFrame:
    """Players named in more than ``share`` of a season's named plays.

    Counts are combined per task before the shuffle, so the exchanged data is
    one partial count per season and player seen by a task; the per-season
    totals come from the same partial counts.
    """
    counts = named.groupBy("season", "player").agg(F.count(F.lit(1)).alias("plays"))
    totals = counts.groupBy("season").agg(F.sum("plays").alias("_n"))
    return (counts.join(totals, "season")
            .where(F.col("plays") > F.col("_n") * share)
            .select("season", "player", "plays"))
