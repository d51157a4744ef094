"""Nearest game copy by quarter-by-quarter margin, found exactly without pairing all copies.

Copies with identical (Q1, Q2, Q3, Q4) are at distance 0; their partner is the
lowest other key of the same vector, found with two aggregations (the lowest
and second-lowest key per vector), so a vector shared by a huge number of
copies is never gathered in one task.

Every other copy has a vector of its own, and its nearest copy is the lowest
key of the nearest *other distinct vector*.  Those are found on a grid: with
cell size ``s`` each vector is compared only with the distinct vectors in its
own and the 80 neighbouring cells, which holds every vector within distance
``s``.  A vector whose best candidate lies within ``s`` is settled; the rest
try again with the cell size doubled.  Dense regions settle at small cells
(few candidates each); only isolated vectors reach large cells, which are
nearly empty around them.  Once the cell size covers the whole range of
margins every remaining vector is settled, so the answer is exact.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
OFFSETS = list(itertools.product((-1, 0, 1), repeat=4))


def _key() -> Column:
    return F.struct("season", "team", "id")


def _cells(df: DataFrame, size: int, prefix: str) -> DataFrame:
    return df.withColumn(f"{prefix}cell", F.array(*[F.floor(F.col(q) / size).cast("int") for q in QUARTERS]))


def nearest_games(quarter_margins: DataFrame) -> DataFrame:
    """For each copy with all four margins, the nearest other copy and the distance."""
    points = (quarter_margins.where(" AND ".join(f"{q} IS NOT NULL" for q in QUARTERS))
              .select("season", "team", "id", *[F.col(q).cast("int").alias(q) for q in QUARTERS])
              .withColumn("key", _key()))
    per_vector = points.groupBy(*QUARTERS).agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("k1"))
    second = (points.join(per_vector.select(*QUARTERS, "k1"), QUARTERS)
              .where(F.col("key") != F.col("k1"))
              .groupBy(*QUARTERS).agg(F.min("key").alias("k2")))
    vectors = per_vector.join(second, QUARTERS, "left").checkpoint()

    shared = (points.join(vectors.where(F.col("copies") > 1), QUARTERS)
              .select("key", F.when(F.col("key") == F.col("k1"), F.col("k2")).otherwise(F.col("k1")).alias("near"),
                      F.lit(0.0).alias("distance")))

    span = vectors.agg(*[(F.max(q) - F.min(q)).alias(q) for q in QUARTERS]).first()
    widest = max([int(span[q] or 0) for q in QUARTERS] + [1])
    candidates = vectors.select(*[F.col(q).alias(f"c_{q}") for q in QUARTERS], F.col("k1").alias("c_key"))
    pending = vectors.where(F.col("copies") == 1).select(*QUARTERS, "k1").checkpoint()
    settled = []
    size = 1
    while True:
        final = size >= widest
        probe = _cells(pending, size, "p_")
        offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in OFFSETS])
        probe = probe.withColumn("_off", F.explode(offsets)).withColumn(
            "cell", F.zip_with("p_cell", "_off", lambda a, b: a + b))
        cand = candidates.withColumn("cell", F.array(*[F.floor(F.col(f"c_{q}") / size).cast("int")
                                                       for q in QUARTERS]))
        dist2 = sum((F.col(q) - F.col(f"c_{q}")) * (F.col(q) - F.col(f"c_{q}")) for q in QUARTERS)
        pairs = (probe.join(cand, "cell")
                 .where(~(F.col("Q1") == F.col("c_Q1")) | ~(F.col("Q2") == F.col("c_Q2"))
                        | ~(F.col("Q3") == F.col("c_Q3")) | ~(F.col("Q4") == F.col("c_Q4")))
                 .withColumn("_d2", dist2.cast("long")))
        best = pairs.groupBy(*QUARTERS).agg(F.min(F.struct("_d2", "c_key")).alias("_best"))
        done = best if final else best.where(F.col("_best._d2") <= size * size)
        done = done.checkpoint()
        settled.append(done)
        if final:
            break
        pending = pending.join(done.select(*QUARTERS), QUARTERS, "left_anti").checkpoint()
        if pending.isEmpty():
            break
        size *= 2
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    lonely = (points.join(found, QUARTERS)
              .select("key", F.col("_best.c_key").alias("near"),
                      F.sqrt(F.col("_best._d2").cast("double")).alias("distance")))
    return shared.where(F.col("near").isNotNull()).unionByName(lonely).select(
        F.col("key.season").alias("season"), F.col("key.team").alias("team"), F.col("key.id").alias("id"),
        F.col("near.season").alias("near_season"), F.col("near.team").alias("near_team"),
        F.col("near.id").alias("near_id"), "distance")
