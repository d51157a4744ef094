"""End-to-end jobs that store their results.

Layout under a store root (a folder on shared storage):

* ``raw/``               raw lines, each copy's newest delivery, by season and team
* ``clean/``             cleaned plays, by season and team
* ``rejects/clean/``     set-aside copies with their reason, by season and team
* ``rejects/page/``      game page fetches that gave no rows
* ``rejects/file/``      landed files that stopped mid-line
* ``rejects/missing/``   scheduled games without any log, by season and team
* ``pages/``             rows of parsed game pages, unless another store of them is named
* ``taken/``             lines taken from pages for scheduled games that no stored log covers
* ``reports/{name}/``    the six reports as CSV with a header, by season and team

Writes replace only the team-seasons they touch (dynamic partition
overwrite), so a rerun over the same input leaves the stored data unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions import scalars as S
from playlog.operators.dimension import small_side
from playlog.plans import clean as C
from playlog.plans import reports as R
from playlog.schemas import CLEAN_COLUMNS, COPY_KEY, ELAPSED_TYPE
from playlog.session import path_exists, spread_by, stage
from playlog.sources import landing as landed
from playlog.sources import pages as P
from playlog.sources import store as ST
from playlog.sources.sinks import file_counts, run_writes, write_partitioned, write_table

CLEAN_SCHEMA = T.StructType([
    T.StructField("season", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("game_id", T.StringType()), T.StructField("seq", T.IntegerType()),
    T.StructField("clock", T.StringType()), T.StructField("away_text", T.StringType()),
    T.StructField("score", T.StringType()), T.StructField("home_text", T.StringType()),
    T.StructField("event", T.StringType()), T.StructField("away_name", T.StringType()),
    T.StructField("home_name", T.StringType()), T.StructField("is_home", T.BooleanType()),
    T.StructField("period", T.IntegerType()), T.StructField("team_score", T.IntegerType()),
    T.StructField("opponent_score", T.IntegerType()), T.StructField("margin", T.IntegerType()),
    T.StructField("elapsed", ELAPSED_TYPE),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("season", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("game_id", T.StringType()), T.StructField("reason", T.StringType()),
])

REPORTS = ["plays_report", "score_timeline", "quarter_checkpoints", "quarter_margins",
           "midquarter_checkpoints", "margin_series"]


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/clean"
    if not path_exists(spark, path):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def read_clean_rejects(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/rejects/clean"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.schema(REJECT_SCHEMA).parquet(path).select(*COPY_KEY, "reason")


def pairs_to_replace(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame | None:
    """(season, team) pairs of ``raw`` if ``root`` already holds clean plays; None for a new store."""
    return raw.select("season", "team").distinct() if path_exists(spark, f"{root}/clean") else None


def store_clean(raw: DataFrame, franchises: DataFrame, root: str, touched: DataFrame | None = None) -> None:
    """Clean ``raw`` and store the plays and the set-aside copies of its team-seasons.

    ``touched`` names (season, team) pairs whose earlier results go even if no new ones come.
    The annotated plays are staged, so that plays and rejects come from one cleaning pass.
    """
    annotated = stage(C.annotate_plays(spread_by(raw, COPY_KEY), franchises), "annotated-plays")
    run_writes(_clean_writes(annotated, root, file_counts(annotated), touched))


def _clean_writes(annotated: DataFrame, root: str, files: DataFrame, touched: DataFrame | None) -> list[Callable[[], None]]:
    return [lambda: write_partitioned(C.kept_plays(annotated), f"{root}/clean", order=["seq"], files=files, touched=touched),
            lambda: write_partitioned(C.rejected_copies(annotated), f"{root}/rejects/clean", files=files, touched=touched)]


def store_clean_and_reports(raw: DataFrame, franchises: DataFrame, root: str, touched: DataFrame | None = None) -> DataFrame:
    """``store_clean``, and the six reports of the same plays under ``reports``; returns the kept plays, flagged.

    Cleaning and flagging are windows over one shuffle by copy, and all writes read what it staged.
    """
    annotated = C.annotate_plays(spread_by(raw, COPY_KEY), franchises)
    plays = stage(R.flag_spread_plays(annotated), "flagged-plays")
    files = file_counts(plays)
    kept = plays.where("reason is null").drop("reason")
    _, reports = _report_writes(kept, franchises, f"{root}/reports", files, touched)
    run_writes(_clean_writes(plays, root, files, touched) + reports)
    return kept


def report_frames(clean: DataFrame, franchises: DataFrame) -> dict[str, DataFrame]:
    return {
        "plays_report": R.plays_report(clean),
        "score_timeline": R.score_timeline(clean, franchises),
        "quarter_checkpoints": R.quarter_checkpoints(clean),
        "quarter_margins": R.quarter_margins(clean),
        "midquarter_checkpoints": R.midquarter_checkpoints(clean),
        "margin_series": R.margin_series(clean),
    }


def write_reports(clean: DataFrame, franchises: DataFrame, out: str,
                  touched: DataFrame | None = None) -> list[tuple[str, DataFrame]]:
    """Write the six reports of ``clean`` as CSV per season and team; returns (name, frame) pairs.

    All six are picked from one staged table of plays with their order and flags, so no window
    over the plays is computed twice.  Most reports read only the few rows that their flags mark.
    Each file holds whole copies sorted by pos, so reading a file back gives the rows in order.
    """
    plays = stage(R.flag_plays(clean), "flagged-plays")
    frames, writes = _report_writes(plays, franchises, out, file_counts(plays), touched)
    run_writes(writes)
    return list(frames.items())


def _report_writes(plays: DataFrame, franchises: DataFrame, out: str, files: DataFrame,
                   touched: DataFrame | None) -> tuple[dict[str, DataFrame], list[Callable[[], None]]]:
    """The six reports of staged, flagged plays, and what writes them."""
    frames = report_frames(plays, franchises)
    marks = {"plays_report": [], "score_timeline": R.TIMELINE_BRANCHES, "quarter_checkpoints": R.QUARTER_BRANCHES,
             "midquarter_checkpoints": R.MIDQUARTER_BRANCHES, "margin_series": R.MIDQUARTER_BRANCHES}

    def writer(name: str, frame: DataFrame):
        order = ["pos"] if "pos" in frame.columns else []
        filled = plays.where(" or ".join(marks[name]) or "true") if name in marks else frame
        return lambda: write_partitioned(frame, f"{out}/{name}", game_col="id", order=order, fmt="csv",
                                         files=files, touched=touched, filled=filled)

    return frames, [writer(name, frame) for name, frame in frames.items()]


def export_reports(spark: SparkSession, clean: DataFrame, franchises: DataFrame, out: str,
                   pairs: DataFrame | None = None) -> DataFrame:
    """Write the six reports of ``clean`` as CSV per season and team.

    ``pairs`` limits the export to some (season, team) pairs; only those
    team-seasons are replaced.  Returns (report, season, team, row_count) for
    what was written, counted from the files.
    """
    if pairs is not None:
        pairs = small_side(pairs.select("season", "team").distinct())
        clean = clean.join(pairs, ["season", "team"], "left_semi")
    counts = []
    for name, frame in write_reports(clean, franchises, out, pairs):
        path = f"{out}/{name}"
        written = (spark.read.option("header", True).schema(csv_schema(frame)).csv(path)
                   .groupBy("season", "team").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("report"), "season", "team", "row_count"))
        if pairs is not None:
            written = written.join(pairs, ["season", "team"], "left_semi").select("report", "season", "team", "row_count")
        counts.append(written)
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def csv_schema(frame: DataFrame) -> T.StructType:
    """The schema of a report as read back from its CSV files (partition columns last)."""
    body = [f for f in frame.schema.fields if f.name not in ("season", "team")]
    return T.StructType(body + [T.StructField("season", T.StringType()),
                                T.StructField("team", T.StringType())])


def season_reports(spark: SparkSession, game_pages: DataFrame, raw_lines: DataFrame,
                   landing_files: DataFrame, franchises: DataFrame, root: str,
                   parsed: P.ParsedPages | None = None) -> DataFrame:
    """The whole flow: pages, stored lines and landed files to the six reports.

    ``parsed`` may name a store of parsed pages shared with other jobs.
    Page rows count as delivered at their fetch time.  Every team-season is
    processed in one job; a rejected game never stops the others.  Returns the
    margin series of every kept copy.
    """
    extracted = (parsed or P.ParsedPages(spark, f"{root}/pages")).rows(game_pages)
    deliveries = (ST.landed_deliveries(landing_files).unionByName(ST.repeated_deliveries(raw_lines))
                  .unionByName(P.ingested_lines(extracted)))
    run_writes([lambda: write_table(P.page_rejects(game_pages, extracted), f"{root}/rejects/page"),
                lambda: write_table(landed.incomplete_files(landing_files), f"{root}/rejects/file"),
                lambda: ST.RawStore(spark, f"{root}/raw").upsert(deliveries)])
    current = ST.RawStore(spark, f"{root}/raw").read()
    return R.margin_series(store_clean_and_reports(current, franchises, root))


def resume_team_seasons(spark: SparkSession, scheduled: DataFrame, stored_lines: DataFrame, game_pages: DataFrame,
                        franchises: DataFrame, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """Bring team-seasons up to date from their schedules and rewrite their six reports.

    ``scheduled`` lists game copies; ``pairs`` limits the run to some (season, team) pairs.  A
    copy's lines come from ``stored_lines`` if they hold it, else from its page.  Lines taken from
    pages stay in the store, so a later run parses only pages of games that are still open.
    Returns ``(season, team, game_id, source, plays)`` for every scheduled copy of the pairs;
    ``source`` is store, page or missing.
    """
    team_season = ["season", "team"]
    if pairs is not None:
        pairs = small_side(pairs.select(*team_season).distinct())
        scheduled = scheduled.join(pairs, team_season, "left_semi")
    wanted = stage(scheduled.select(*COPY_KEY).distinct(), "scheduled")
    touched = wanted.select(*team_season).distinct() if pairs is None else pairs
    stored = stage(stored_lines.join(wanted, COPY_KEY, "left_semi"), "scheduled-lines")
    without_log = wanted.join(stored, COPY_KEY, "left_anti")

    taken = ST.RawStore(spark, f"{root}/taken")
    unread = without_log.join(taken.read(), COPY_KEY, "left_anti")
    pages = game_pages.withColumn("game_id", S.game_id_from_href("url"))
    extracted = stage(P.extract_page_rows(pages.join(unread, COPY_KEY, "left_semi")), "open-pages")
    taken.upsert(P.ingested_lines(extracted))

    from_pages = taken.read().join(without_log, COPY_KEY, "left_semi")
    kept = store_clean_and_reports(stored.unionByName(from_pages), franchises, root, touched)
    fetched = pages.select(*COPY_KEY, F.lit("no usable page").alias("reason")).distinct()
    missing = without_log.join(from_pages, COPY_KEY, "left_anti").join(fetched, COPY_KEY, "left").na.fill("never fetched", ["reason"])
    write_partitioned(missing, f"{root}/rejects/missing", touched=touched)

    source = stored.select(*COPY_KEY, F.lit("store").alias("source")).distinct().unionByName(
        from_pages.select(*COPY_KEY, F.lit("page").alias("source")).distinct())
    plays = kept.groupBy(*COPY_KEY).agg(F.count("*").alias("plays"))
    return wanted.join(source, COPY_KEY, "left").join(plays, COPY_KEY, "left").na.fill({"source": "missing", "plays": 0})
