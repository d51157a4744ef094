"""Deliveries of game logs and the raw store that keeps each copy's newest one.

A *delivery* is every line of one game copy that arrived at one ``landed_at``.
Both stored raw lines and landed files supply deliveries.  The store keeps,
per copy, only the delivery with the latest ``landed_at``: whole copies are
replaced, deliveries are never mixed, and merging the same inputs again or in
another order of batches gives the same rows.  Of deliveries that arrived at the
same time, a landed file goes before stored lines and those before a page; then the
longer file or the later page.  The store keeps this precedence with the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.operators.dimension import small_side
from playlog.schemas import COPY_KEY, LINE_FIELDS, PRECEDENCE, STORED_LINE_SCHEMA
from playlog.session import path_exists, stage
from playlog.sources import landing as landed
from playlog.sources.sinks import file_counts, write_partitioned

DELIVERY_COLUMNS = [*COPY_KEY, "seq", *LINE_FIELDS, "landed_at"]


def stored_precedence() -> Column:
    return F.array(F.lit(1).cast("long"))


def repeated_deliveries(raw_lines: DataFrame) -> DataFrame:
    """Stored raw lines as they are, repeated rows included, for steps that keep each line once themselves."""
    return raw_lines.select(*DELIVERY_COLUMNS).withColumn(PRECEDENCE, stored_precedence())


def stored_deliveries(raw_lines: DataFrame) -> DataFrame:
    """Stored raw lines with exact repeated rows (same copy, arrival and seq) once."""
    return repeated_deliveries(raw_lines).dropDuplicates([*COPY_KEY, "landed_at", "seq"])


def landed_deliveries(landing_files: DataFrame) -> DataFrame:
    """Lines of every complete landed file, one body per path and arrival."""
    precedence = F.array(F.lit(2).cast("long"), F.length("body").cast("long"), F.xxhash64("body"))
    return landed.explode_lines(landed.complete_deliveries(landing_files).withColumn(PRECEDENCE, precedence), PRECEDENCE)


def combine_deliveries(*sources: DataFrame) -> DataFrame:
    """Union of delivered lines from several sources.

    When two sources hold a delivery of one copy at one arrival time, the
    earlier source in ``sources`` wins, so the two are never mixed.
    """
    tagged = None
    for rank, lines in enumerate(sources):
        part = lines.select(*DELIVERY_COLUMNS).withColumn("_source", F.lit(rank))
        tagged = part if tagged is None else tagged.unionByName(part)
    if len(sources) == 1:
        return tagged.drop("_source")
    w = Window.partitionBy(*COPY_KEY, "landed_at")
    return (tagged.withColumn("_first_source", F.min("_source").over(w))
            .where(F.col("_source") == F.col("_first_source")).drop("_source", "_first_source"))


def all_deliveries(raw_lines: DataFrame, landing_files: DataFrame | None) -> DataFrame:
    """Every delivery from landed files and stored raw lines (a landed file wins a tie)."""
    stored = stored_deliveries(raw_lines)
    if landing_files is None:
        return stored.select(*DELIVERY_COLUMNS)
    return combine_deliveries(landed_deliveries(landing_files), stored)


def newest_arrivals(deliveries: DataFrame) -> DataFrame:
    """Per copy, the latest landed_at with its highest precedence: an aggregate that combines on the map side."""
    return deliveries.groupBy(*COPY_KEY).agg(F.max(F.struct("landed_at", PRECEDENCE)).alias("_newest"))


def lines_of_newest(deliveries: DataFrame, newest: DataFrame) -> DataFrame:
    """The lines, repeats included, of the deliveries that ``newest_arrivals`` chose.

    Nothing exceeds the newest delivery, so ``>=`` finds it; an equality would become part
    of the join key and have all lines shuffled by it, and again by copy.
    """
    order = F.struct("landed_at", PRECEDENCE)
    return deliveries.join(newest, COPY_KEY).where(order >= F.col("_newest")).drop("_newest")


def newest_delivery(deliveries: DataFrame) -> DataFrame:
    """Per copy, the lines of the delivery with the latest landed_at, then the highest precedence."""
    return lines_of_newest(deliveries, newest_arrivals(deliveries)).dropDuplicates([*COPY_KEY, "seq"])


def distinct_lines_by_copy(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``lines`` with exact repeated rows removed, hash-partitioned on the copy key.

    The distinct lines of each copy are gathered with ``collect_set``, whose
    partial aggregation removes repeats inside every map task before the
    shuffle.  So however many times one copy was stored, the exchange carries
    at most its distinct lines per map task, and the shuffle is on the copy key
    itself, which every later window over the copy reuses.
    """
    line = F.struct(*[F.col(c) for c in columns])
    return (lines.groupBy(*COPY_KEY).agg(F.collect_set(line).alias("_lines"))
            .select(*COPY_KEY, F.explode("_lines").alias("_line"))
            .select(*COPY_KEY, *[F.col(f"_line.{c}").alias(c) for c in columns]))


def newest_of_sources(*sources: DataFrame) -> DataFrame:
    """Per copy, the newest delivery among several sources (an earlier source wins a tie).

    The newest arrival of each copy in each source is an aggregate that combines on the map
    side.  Lines meet it by copy alone, so they are shuffled once, and what is then gathered
    per copy (``distinct_lines_by_copy``) is one delivery, however often it was sent.
    The result is partitioned on the copy key, which later windows over it reuse.
    """
    tagged = None
    for rank, lines in enumerate(sources):
        part = lines.select(*DELIVERY_COLUMNS).withColumn("_source", F.lit(rank))
        tagged = part if tagged is None else tagged.unionByName(part)
    arrivals = [F.max(F.when(F.col("_source") == rank, F.col("landed_at"))).alias(f"_newest_{rank}") for rank in range(len(sources))]
    newest = tagged.groupBy(*COPY_KEY).agg(*arrivals)
    current = tagged.join(newest, COPY_KEY)
    for rank in range(len(sources)):
        arrival = F.col(f"_newest_{rank}")
        beaten = (arrival > F.col("landed_at")) | ((arrival >= F.col("landed_at")) & (F.col("_source") > rank))
        current = current.where(~F.coalesce(beaten, F.lit(False)))
    lines = current.where(F.col("landed_at").isNotNull())
    return distinct_lines_by_copy(lines, [c for c in DELIVERY_COLUMNS if c not in COPY_KEY])


def current_lines(raw_lines: DataFrame, landing_files: DataFrame | None) -> DataFrame:
    """Lines of each copy's newest delivery, exact repeats removed, for cleaning."""
    stored = raw_lines.select(*DELIVERY_COLUMNS)
    if landing_files is None:
        return newest_of_sources(stored)
    return newest_of_sources(landed_deliveries(landing_files), stored)


def merge_raw_store(raw_lines: DataFrame, landing_files: DataFrame | None) -> DataFrame:
    """The current raw lines of every copy from stored lines and landed files, each line once."""
    return current_lines(raw_lines, landing_files).dropDuplicates([*COPY_KEY, "seq"])


def arrivals(deliveries: DataFrame) -> DataFrame:
    """``(season, team, game_id, arrival)``: when each copy's newest delivery came, its precedence and its last line."""
    return deliveries.groupBy(*COPY_KEY).agg(F.max(F.struct("landed_at", PRECEDENCE, "seq")).alias("arrival"))


class ArrivalLedger:
    """What has been taken in: the newest arrival of every copy.

    A run adds its copies after everything that depends on them is written.  So a copy in the
    ledger needs no more work, and one that a stopped run left half done is taken in again.
    Adding a copy twice changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def unseen(self, found: DataFrame) -> DataFrame:
        """The rows of ``found`` (see ``arrivals``) that are newer than what the ledger holds of their copy."""
        if not path_exists(self.spark, self.path):
            return found
        held = self.spark.read.schema(found.schema).parquet(self.path).groupBy(*COPY_KEY).agg(F.max("arrival").alias("_held"))
        return found.join(held, COPY_KEY, "left").where(F.col("_held").isNull() | (F.col("arrival") > F.col("_held"))).drop("_held")

    def add(self, taken: DataFrame) -> None:
        taken.write.mode("append").parquet(self.path)


class RawStore:
    """A raw-line table partitioned by season and team holding each copy's newest delivery."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def _stored(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], STORED_LINE_SCHEMA)
        return self.spark.read.schema(STORED_LINE_SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        """The lines of every copy's newest delivery."""
        return self._stored().select(*DELIVERY_COLUMNS)

    def upsert(self, deliveries: DataFrame) -> DataFrame:
        """Merge ``deliveries`` in and return the touched (season, team) pairs.

        Only the team-seasons that the deliveries touch are read (the pairs are
        broadcast after a size check, so the store's partitions are pruned at
        run time) and rewritten.  The merged rows are staged on shared storage
        before the overwrite, so the write never reads the files it replaces.
        A new store is written straight away: the newest arrivals, one row per copy, are staged,
        so that the lines are read once more only and cross the network once, to their files.
        """
        incoming = deliveries.select(*DELIVERY_COLUMNS, PRECEDENCE)
        if not self.exists():
            newest = stage(newest_arrivals(incoming), "newest-arrivals")
            write_partitioned(lines_of_newest(incoming, newest), self.path, order=["seq"],
                              files=file_counts(newest), once=["seq"])
            return self.read().select("season", "team").distinct()
        pairs = small_side(incoming.select("season", "team").distinct())
        current = self._stored().join(pairs, ["season", "team"], "left_semi")
        merged = stage(newest_delivery(incoming.unionByName(current)), "raw-merge")
        write_partitioned(merged, self.path, order=["seq"])
        return merged.select("season", "team").distinct()
