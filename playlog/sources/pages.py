"""Fetched web pages: game logs from play-by-play pages and game links from schedules.

Each page is parsed once, on an executor, by a Python UDF; everything after
that (choosing the fetch to keep, rejects, ids and urls, numbering) is native
Spark.  Pages are large, and so are their tables: plain UDFs get a hundred of them at a
time, while an Arrow batch would hold ten thousand.  The fetch to keep is chosen from one row per page, so however often a
url was fetched, no task ever holds the rows of all its fetches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions import scalars as S
from playlog.operators.dimension import small_side
from playlog.schemas import DEFAULT_ARCHIVE_BASE, LINE_FIELDS, PRECEDENCE
from playlog.session import path_exists, spread_for_python, stage
from playlog.sources import html_tables

PAGE_KEY = ["season", "team", "url"]
OK_STATUS = 200

REASON_BAD_STATUS = "bad status"

_EXTRACTED = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetch", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in LINE_FIELDS],
])

_TABLE = T.StructType([_EXTRACTED["state"], T.StructField("rows", T.ArrayType(T.StructType(_EXTRACTED.fields[7:])))])

_ANCHORS = T.ArrayType(T.StructType([
    T.StructField("anchor_no", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("blank", T.BooleanType()),
]))

_PLAY_LINKS = T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("name", T.StringType())]))


def _page_udf(read: Callable, returns: T.DataType) -> Callable:
    """``read`` as a UDF; as it is marked non-deterministic, no filter on its result has pages parsed again."""
    return F.udf(read, returns, useArrow=False).asNondeterministic()


_play_table = _page_udf(html_tables.play_rows, _TABLE)
_table_state = _page_udf(html_tables.table_state, T.StringType())
_table_anchors = _page_udf(html_tables.table_anchors, _ANCHORS)
_play_links = _page_udf(html_tables.play_links, _PLAY_LINKS)


def _usable_fetches(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body; ``fetch`` is a hash of all that the parsed rows depend on."""
    fetched = pages.where((F.col("status") == OK_STATUS) & F.col("html").isNotNull())
    columns = ["page_id", "season", "team", "url", "fetched_at", "html"]
    return fetched.select(*columns, F.xxhash64(*columns).alias("fetch"))


def extract_page_rows(pages: DataFrame) -> DataFrame:
    """Rows of the play-by-play table of every fetch with status 200 and a body.

    A page with no table or an empty table gives one row with a null seq and
    its ``state`` ('missing table' or 'empty table'); a page with rows gives one
    row per table row, with state 'rows'.
    """
    return _parse(_usable_fetches(pages))


def _parse(fetches: DataFrame) -> DataFrame:
    fetch = _EXTRACTED.names[:6]
    tables = spread_for_python(fetches, "page_id").select(*fetch, _play_table("html").alias("_table"))
    rows = tables.select(*fetch, "_table.state", F.explode_outer("_table.rows").alias("_row"))
    return rows.select(*fetch, "state", "_row.*")


class ParsedPages:
    """The rows of parsed pages on shared storage, so that no page is parsed twice.

    Pages that the store does not hold yet, or held with another body, are parsed and
    added.  One task writes all rows of a page into one file, so a stopped run leaves whole
    pages, and the next one goes on with the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_EXTRACTED).parquet(self.path)

    def rows(self, pages: DataFrame) -> DataFrame:
        """What ``extract_page_rows`` gives for ``pages``, read from the store."""
        if not path_exists(self.spark, self.path):
            extract_page_rows(pages).write.mode("append").parquet(self.path)
            return self._stored()
        asked = stage(_usable_fetches(pages).select("page_id", "fetch"), "asked-pages")
        held = stage(self._stored().select("page_id", "fetch").distinct(), "parsed-pages")
        new = small_side(asked.join(held, ["page_id", "fetch"], "left_anti").select("fetch").distinct())
        if not new.isEmpty():
            unread = _usable_fetches(pages).join(new, "fetch", "left_semi")
            _parse(unread).write.mode("append").parquet(self.path)
        others = held.join(asked, ["page_id", "fetch"], "left_anti").select("fetch")
        return self._stored().join(small_side(others), "fetch", "left_anti").select(_EXTRACTED.names)


def scan_states(pages: DataFrame) -> DataFrame:
    """``(page_id, state)`` of every fetch with status 200 and a body; each page is read up to its table's first row."""
    fetched = spread_for_python(_usable_fetches(pages).select("page_id", "html"), "page_id")
    return fetched.select("page_id", _table_state("html").alias("state"))


def page_states(pages: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Per fetch: (page_id, season, team, url, fetched_at, status, state).

    States come from ``extracted`` rows if these are at hand, else from a scan for the tables.
    """
    states = scan_states(pages) if extracted is None else extracted
    states = states.groupBy("page_id").agg(F.first("state").alias("state"))
    return (pages.select("page_id", "season", "team", "url", "fetched_at", "status")
            .join(states, "page_id", "left")
            .withColumn("state", F.coalesce("state", F.lit(REASON_BAD_STATUS))))


def page_rejects(pages: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Fetches that yield no rows: (page_id, season, team, url, reason)."""
    return (page_states(pages, extracted).where(F.col("state") != html_tables.TABLE_ROWS)
            .select("page_id", "season", "team", "url", F.col("state").alias("reason")))


def ingested_lines(extracted: DataFrame) -> DataFrame:
    """Raw lines of the latest usable fetch per (season, team, url), with its fetch time.

    A fetch is usable when it has status 200 and a non-empty play-by-play table.
    The fetch to keep is chosen from one row per page with aggregations that
    combine on the map side, so a url fetched very many times never gathers
    all its rows in one task; then only the chosen pages' rows are kept.  The
    choice is staged, so reading the lines again does not repeat it.
    """
    usable = extracted.where(F.col("state") == html_tables.TABLE_ROWS)
    fetches = usable.select(*PAGE_KEY, "fetched_at", "page_id").distinct()
    chosen = (fetches.groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "page_id")).alias("_newest"))
              .select(F.col("_newest.page_id").alias("page_id")))
    rows = usable.join(small_side(stage(chosen, "chosen-pages")), "page_id", "left_semi")
    return rows.select("season", "team", S.game_id_from_href("url").alias("game_id"), "seq",
                       *LINE_FIELDS, F.col("fetched_at").alias("landed_at"),
                       F.array(F.lit(0).cast("long"), F.col("page_id")).alias(PRECEDENCE))


def refetch_queue(pages: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """(season, team, url) with no usable fetch: attempts and the latest fetch's time and status."""
    states = page_states(pages, extracted)
    usable = (F.col("status") == OK_STATUS) & (F.col("state") == html_tables.TABLE_ROWS)
    per_url = states.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(usable.cast("int")).alias("_usable"),
        F.max_by(F.struct("fetched_at", "status"), F.struct("fetched_at", "page_id")).alias("_last"))
    return (per_url.where(F.col("_usable") == 0)
            .select(*PAGE_KEY, "attempts", F.col("_last.fetched_at").alias("last_fetched_at"),
                    F.col("_last.status").alias("last_status")))


def schedule_links(schedule_pages: DataFrame, base: str = DEFAULT_ARCHIVE_BASE) -> DataFrame:
    """Game links of each schedule page in document order, numbered per page from 1.

    Only anchors inside the ``games`` table whose href starts with
    '/boxscores/', ends with '.html' and whose text is not blank count; a page
    with another status or no body gives none.  Repeated links stay.
    """
    fetched = schedule_pages.where((F.col("status") == OK_STATUS) & F.col("html").isNotNull())
    pages = spread_for_python(fetched.select("page_id", "season", "team", "html"), "page_id")
    anchors = pages.select("page_id", "season", "team", F.inline(_table_anchors("html")))
    links = anchors.where(F.col("href").startswith("/boxscores/") & F.col("href").endswith(".html")
                          & ~F.col("blank"))
    w = Window.partitionBy("page_id").orderBy("anchor_no")
    game_id = S.game_id_from_href("href")
    return links.select("page_id", "season", "team", F.row_number().over(w).alias("link_no"),
                        game_id.alias("game_id"), S.pbp_url(game_id, base).alias("url"))


def scheduled_copies(links: DataFrame) -> DataFrame:
    """Distinct (season, team, game_id, url) linked on any schedule page."""
    return links.select("season", "team", "game_id", "url").distinct()


def schedule_addresses(franchises: DataFrame, schedule_pages: DataFrame) -> DataFrame:
    """Schedule page address of every franchise and season, how often it was fetched, and whether usably.

    Seasons are those of the fetched schedule pages; the few franchise codes are listed for each.
    """
    codes = sorted(row.code for row in franchises.select("code").distinct().collect())
    wanted = schedule_pages.select("season").distinct().select(
        "season", F.explode(F.array(*map(F.lit, codes)).cast("array<string>")).alias("team"))
    fetched = schedule_pages.groupBy("url").agg(
        F.count("*").alias("fetches"), F.max("fetched_at").alias("last_fetched_at"),
        F.max((F.col("status") == 200) & F.col("html").isNotNull()).alias("usable"))
    return wanted.withColumn("url", S.schedule_url("team", "season")).join(fetched, "url", "left").select(
        "season", "team", "url", F.coalesce("fetches", F.lit(0)).alias("fetches"), "last_fetched_at",
        F.coalesce("usable", F.lit(False)).alias("usable"))


def player_directory(pages: DataFrame) -> DataFrame:
    """Players linked in play-by-play tables: every name an id was shown under, its games and first and last season.

    Only the newest usable fetch of each game copy counts, as for its lines.  A page yields one
    row with its distinct links, so choosing the fetch moves a few dozen links per copy.
    """
    fetched = pages.where((F.col("status") == OK_STATUS) & F.col("html").isNotNull()).select(
        "page_id", "season", "team", S.game_id_from_href("url").alias("game_id"), "fetched_at", "html")
    links = spread_for_python(fetched, "page_id").withColumn("links", _play_links("html")).drop("html").where("links is not null")
    newest = links.groupBy("season", "team", "game_id").agg(F.max_by("links", F.struct("fetched_at", "page_id")).alias("links"))
    players = newest.select("season", "game_id", F.explode("links").alias("link")).where(
        "startswith(link.href, '/players/') and endswith(link.href, '.html') and link.name <> ''")
    games = players.groupBy(S.game_id_from_href("link.href").alias("player_id"), F.col("link.name").alias("name"), "game_id").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    return games.groupBy("player_id", "name").agg(
        F.count("*").alias("games"), F.min("first_season").alias("first_season"), F.max("last_season").alias("last_season"))
