"""Writers for partitioned tables.

Output is laid out by ``season`` and ``team``.  Rows are first spread over
``(season, team, bucket)``, where the bucket hashes the game id and each
team-season gets as many buckets as it has thousands of games
(``GAMES_PER_FILE``).  So a team-season holding a large share of all games is
written by proportionally many tasks, while a small one stays in one file.
Rows of one game copy always land in one file, sorted, so reading a file back
gives them in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.operators.dimension import small_side
from playlog.session import path_exists, stage

PARTITION_COLUMNS = ["season", "team"]
# About 430 lines per game: 2,000 games make files of a few hundred MB.
GAMES_PER_FILE = 2_000
WRITES_AT_ONCE = 8


def file_counts(df: DataFrame, game_col: str = "game_id", games_per_file: int = GAMES_PER_FILE) -> DataFrame:
    """(season, team, files): how many files, and so write tasks, each team-season gets.

    Only three columns are read, and the distinct games are combined on the
    map side.  The result has one row per team-season and is staged on shared
    storage, so the writes that use it never recompute it.
    """
    games = df.select("season", "team", F.col(game_col).alias("_game")).distinct()
    counts = games.groupBy("season", "team").agg(F.count(F.lit(1)).alias("_games"))
    files = counts.select("season", "team",
                          F.ceil(F.col("_games") / F.lit(games_per_file)).cast("int").alias("files"))
    return stage(files, "write-files")


def cluster_for_write(df: DataFrame, game_col: str = "game_id", order: Sequence[str] = (),
                      files: DataFrame | None = None, once: Sequence[str] = ()) -> DataFrame:
    """Spread rows over (season, team, hash of game modulo its files) and sort each task's rows.

    ``files`` is a ``file_counts`` table (computed from ``df`` when absent); it
    is broadcast after a size check.  The number of tasks is given, since Spark would
    merge them by size: a small table can have thousands of files, and opening them is the work.
    Of rows of one game that are equal in the columns ``once``, one is kept; this takes no further shuffle.
    """
    files = file_counts(df, game_col) if files is None else files
    keyed = df.join(small_side(files.select("season", "team", F.col("files").alias("_files"))),
                    PARTITION_COLUMNS, "left")
    bucket = F.pmod(F.xxhash64(F.col(game_col)), F.coalesce(F.col("_files"), F.lit(1)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = keyed.withColumn("_bucket", bucket).drop("_files").repartition(tasks, *PARTITION_COLUMNS, "_bucket")
    game = [*PARTITION_COLUMNS, "_bucket", game_col]
    if once:
        spread = spread.dropDuplicates([*game, *once])
    return spread.sortWithinPartitions(*game, *order).drop("_bucket")


def clear_partitions(df: DataFrame, path: str, pairs: DataFrame, fmt: str = "parquet") -> None:
    """Leave no rows in what ``path`` stores of the given (season, team) pairs.

    An overwrite replaces only partitions that get rows.  Those that lost all of theirs are
    few; each is overwritten with an empty file of the columns of ``df``.
    """
    spark = df.sparkSession
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    empty = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name not in PARTITION_COLUMNS]))
    named = pairs.select(*PARTITION_COLUMNS).distinct().where("season is not null and team is not null").toLocalIterator()
    folders = [f"{path}/season={escape(season)}/team={escape(team)}" for season, team in named]
    run_writes([partial(_write, empty.write.mode("overwrite"), folder, fmt) for folder in folders if path_exists(spark, folder)])


def _write(writer: DataFrameWriter, path: str, fmt: str) -> None:
    if fmt == "csv":
        writer.csv(path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="")
    else:
        writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, game_col: str = "game_id",
                      order: Sequence[str] = (), fmt: str = "parquet",
                      files: DataFrame | None = None, touched: DataFrame | None = None,
                      filled: DataFrame | None = None, once: Sequence[str] = ()) -> None:
    """Write ``df`` under ``path`` partitioned by season and team; only its team-seasons are replaced.

    ``files`` may pass a ``file_counts`` table shared by several writes of the same games.
    ``touched`` names (season, team) pairs whose earlier rows go even if no new ones come;
    ``filled`` may pass the pairs that ``df`` has rows for, if they are cheaper to find elsewhere.
    A new table has no earlier rows to look for.  Of rows of one game equal in ``once``, one is written.
    """
    replaces = touched is not None and path_exists(df.sparkSession, path)
    writer = (cluster_for_write(df, game_col, order, files, once).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS))
    _write(writer, path, fmt)
    if replaces:
        filled = df if filled is None else filled
        emptied = touched.select(*PARTITION_COLUMNS).join(filled.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti")
        clear_partitions(df, path, emptied, fmt)


def write_table(df: DataFrame, path: str) -> None:
    """Write a small side table (rejects, summaries) as one overwrite."""
    df.write.mode("overwrite").parquet(path)


def run_writes(writes: Sequence[Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of them.

    Jobs submitted from separate threads are scheduled side by side, so the
    cluster's cores are shared among the writes instead of idling while one
    small stage finishes.  The first failure is raised after every write has
    ended.
    """
    if len(writes) <= 1:
        for write in writes:
            write()
        return
    with ThreadPoolExecutor(max_workers=min(len(writes), WRITES_AT_ONCE)) as pool:
        futures = [pool.submit(write) for write in writes]
    for future in futures:
        future.result()
