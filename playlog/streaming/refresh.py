"""Incremental ingestion with Structured Streaming.

Landed game files and fetched game pages are read as file streams; each
micro-batch is handed to ``foreachBatch``, which runs the batch operators:

1. set aside unusable inputs (incomplete files, failed fetches) into a
   folder named after the batch id, so a replayed batch overwrites its own
   output instead of adding to it;
2. look up in a ledger of arrivals which copies are new or newer, and stop if none is;
3. upsert their deliveries into the raw store (newest delivery per copy
   wins, whole copies replaced, so replays and reordering change nothing);
4. re-clean the team-seasons they belong to and rebuild what depends on
   them (reports, standings);
5. enter them in the ledger.

One file is one whole game, so no streaming state is needed: the stores are
the state.  Progress lives in the checkpoint folder, so a restarted query
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.operators.dimension import small_side
from playlog.plans import games as G
from playlog.plans import pipeline as PL
from playlog.schemas import COPY_KEY, PRECEDENCE
from playlog.session import stage
from playlog.sources import landing as landed
from playlog.sources import pages as P
from playlog.sources import store as ST
from playlog.sources.sinks import run_writes, write_partitioned, write_table


class StoreRefresher:
    """Keeps the raw store, clean plays, rejects, reports and standings under ``root`` current."""

    def __init__(self, spark: SparkSession, root: str, franchises: DataFrame,
                 reports: bool = True, standings: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.franchises = franchises
        self.reports = reports
        self.standings = standings
        self.raw = ST.RawStore(spark, f"{self.root}/raw")
        self.ledger = ST.ArrivalLedger(spark, f"{self.root}/ledger")
        self._waiting: DataFrame | None = None

    def seed(self, raw_lines: DataFrame) -> None:
        """Load the stored raw lines before the stream starts.

        Every start does so: it completes what a stopped run left undone and takes in lines
        added since.  Copies that the ledger holds are only counted, not loaded again.
        """
        self.refresh(self._seed_deliveries(raw_lines))

    @staticmethod
    def _seed_deliveries(raw_lines: DataFrame) -> DataFrame:
        return raw_lines.select(*ST.DELIVERY_COLUMNS).withColumn(PRECEDENCE, ST.stored_precedence())

    def follow(self, stream: DataFrame, raw_lines: DataFrame, checkpoint: str) -> None:
        """Take in stored raw lines and every available micro-batch of landed files.

        The stored lines go in with the first batch, so a team-season that both touch is
        rebuilt once.  Without a new batch they are taken in alone, as by ``seed``.
        """
        self._waiting = self._seed_deliveries(raw_lines)
        run_stream(stream, self.landing_batch, checkpoint)
        if self._waiting is not None:
            self.refresh(self._waiting)
            self._waiting = None

    def refresh(self, deliveries: DataFrame) -> None:
        """Take in what is new in ``deliveries`` and rebuild the team-seasons that it touches."""
        news = stage(self.ledger.unseen(ST.arrivals(deliveries)), "new-copies")
        if news.isEmpty():
            return
        fresh = deliveries.join(small_side(news.select(*COPY_KEY)), COPY_KEY, "left_semi")
        touched = small_side(stage(self.raw.upsert(fresh), "touched"))
        current = self.raw.read().join(touched, ["season", "team"], "left_semi")
        PL.store_clean(current, self.franchises, self.root, touched)
        clean = PL.read_clean(self.spark, self.root).join(touched, ["season", "team"], "left_semi")
        if self.reports:
            PL.write_reports(clean, self.franchises, f"{self.root}/reports", touched)
        if self.standings:
            write_partitioned(stage(G.season_standings(G.final_scores(clean)), "standings"), f"{self.root}/standings",
                              game_col="team", touched=touched)
        self.ledger.add(news)

    def read_standings(self) -> DataFrame:
        """The maintained standings, one row per tracked team-season."""
        schema = T.StructType([
            T.StructField("games", T.LongType()), T.StructField("wins", T.LongType()),
            T.StructField("losses", T.LongType()), T.StructField("ties", T.LongType()),
            T.StructField("points_for", T.LongType()), T.StructField("points_against", T.LongType()),
            T.StructField("avg_margin", T.DoubleType()), T.StructField("win_pct", T.DoubleType()),
            T.StructField("season", T.StringType()), T.StructField("team", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/standings").select(
            "season", "team", "games", "wins", "losses", "ties", "points_for", "points_against",
            "avg_margin", "win_pct")

    def landing_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of landed files."""
        write_table(landed.incomplete_files(batch), f"{self.root}/rejects/file/batch_id={batch_id}")
        deliveries = ST.landed_deliveries(batch)
        if self._waiting is not None:
            deliveries = deliveries.unionByName(self._waiting)
        self.refresh(deliveries)
        self._waiting = None

    def page_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of fetched game pages."""
        extracted = stage(P.extract_page_rows(batch), "page-rows")
        run_writes([lambda: write_table(P.page_rejects(batch, extracted), f"{self.root}/rejects/page/batch_id={batch_id}"),
                    lambda: self.raw.upsert(P.ingested_lines(extracted))])


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler`` on every available micro-batch, then stop (restartable)."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the Parquet files under ``path``, oldest first, ``files_per_batch`` at a time.

    With None, a batch takes all files that have arrived.  Every batch rewrites the team-seasons that
    it touches, so a backlog taken in at once costs as much as its files, not that for each of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
