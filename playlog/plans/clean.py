"""Cleaning: raw lines of each game copy into typed plays from the tracked side.

Per copy, in line order:

1. drop period banners ("1st Q", "2nd OT", ...);
2. drop lines identical to an earlier line (nulls equal) - this also removes the
   team header repeated in every period, and, as in the source logs' own
   processing, a second identical play in the same second;
3. carry the latest 'Start of …' period forward, from period 1;
4. take the team names from the first remaining line (the header) and drop it;
5. carry the latest real score over period markers and scoreless lines, with
   the period-1 opening line at 12:00.0 reading 0-0;
6. find the tracked team's side from its franchise location, and compute
   team score, opponent score, margin and elapsed game seconds.

A copy whose team is unknown, whose team is on neither side, or which holds a
malformed kept score or clock is set aside whole with a reason; the others go on.

Everything runs as windows over the copy key.  The input is hash-partitioned
on the copy key once and every later window reuses that partitioning, so the
whole cleaning step costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import scalars as S
from playlog.operators.dimension import small_side
from playlog.operators.ordered import running
from playlog.schemas import CLEAN_COLUMNS, COPY_KEY, LINE_FIELDS

REASON_UNKNOWN_TEAM = "unknown team"
REASON_NEITHER_SIDE = "team on neither side"
REASON_MALFORMED = "malformed value"

OPENING_CLOCK = "12:00.0"


def drop_banners(raw: DataFrame) -> DataFrame:
    """Remove period banner lines; a null first field is kept."""
    return raw.where(~S.is_banner("a"))


def repeat_flag(raw: DataFrame) -> DataFrame:
    """Mark lines equal in a..event (nulls equal) to an earlier line of the same copy.

    Rows are sorted by their fields within the copy, so equal lines are
    adjacent and a line repeats when it equals its predecessor.  The window is
    partitioned by the copy key alone, so it shares the copy-key shuffle with
    every later step.  Exact copies of one line (same seq) count as repeats.
    """
    w = Window.partitionBy(*COPY_KEY).orderBy(*LINE_FIELDS, "seq")
    same = F.lit(True)
    for name in LINE_FIELDS:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(w))
    first = F.row_number().over(w) == 1
    return raw.withColumn("_repeat", ~first & same)


def dedup_rows(raw: DataFrame) -> DataFrame:
    """Remove lines equal in a..event to an earlier line of the same copy."""
    return repeat_flag(raw).where(~F.col("_repeat")).drop("_repeat")


def carried_period():
    """The latest period-start mark at or before a line, 1 before any."""
    return F.coalesce(
        F.last(S.period_number("b"), ignorenulls=True).over(running(COPY_KEY, ["seq"])), F.lit(1))


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Period, header names and carried score for deduplicated, banner-free lines.

    All window columns share one specification (copy key, seq order), so
    Catalyst evaluates them in a single window pass.
    """
    run = running(COPY_KEY, ["seq"])
    period = carried_period()
    line_no = F.row_number().over(Window.partitionBy(*COPY_KEY).orderBy("seq"))
    header = F.first(F.struct(F.col("b").alias("away"), F.col("f").alias("home"))).over(run)
    out = (lines.withColumn("period", period)
           .withColumn("_line_no", line_no)
           .withColumn("_header", header))
    opening = (F.col("period") == 1) & (F.col("a") == OPENING_CLOCK)
    marker = S.is_period_marker("b")
    updates = (F.col("_line_no") > 1) & ~opening & ~marker & F.col("d").isNotNull()
    carried = F.last(F.when(updates, F.col("d")), ignorenulls=True).over(run)
    score = (F.when(opening, F.lit("0-0"))
             .when(updates, F.col("d"))
             .otherwise(F.coalesce(carried, F.lit("0-0"))))
    return (out.withColumn("score", score)
            .where(F.col("_line_no") > 1)
            .withColumn("away_name", F.col("_header.away"))
            .withColumn("home_name", F.col("_header.home"))
            .drop("_line_no", "_header"))


def prepared_lines(raw: DataFrame) -> DataFrame:
    """Banner-free, deduplicated lines with period, header names and carried score."""
    lines = raw.select(*COPY_KEY, "seq", *LINE_FIELDS)
    return annotate_lines(dedup_rows(drop_banners(lines)))


def annotate_plays(raw: DataFrame, franchises: DataFrame) -> DataFrame:
    """Typed plays of every copy, each with ``reason`` (null for copies that are kept)."""
    lines = prepared_lines(raw)
    teams = small_side(franchises.select(F.col("code").alias("team"), "location"))
    lines = lines.join(teams, "team", "left")
    is_home = (F.when(F.col("location") == F.col("home_name"), F.lit(True))
               .when(F.col("location") == F.col("away_name"), F.lit(False)))
    plays = lines.withColumn("is_home", is_home)
    team_score, opponent_score = S.split_score("score", "is_home")
    remaining = S.clock_seconds("a")
    plays = (plays.withColumn("team_score", team_score)
             .withColumn("opponent_score", opponent_score)
             .withColumn("margin", F.col("team_score") - F.col("opponent_score"))
             .withColumn("elapsed", S.elapsed_seconds("period", remaining)))
    copy = Window.partitionBy(*COPY_KEY)
    malformed = F.max((~S.valid_score("score") | ~S.valid_clock("a")).cast("int")).over(copy) > 0
    reason = (F.when(F.col("location").isNull(), F.lit(REASON_UNKNOWN_TEAM))
              .when(F.col("is_home").isNull(), F.lit(REASON_NEITHER_SIDE))
              .when(malformed, F.lit(REASON_MALFORMED)))
    plays = plays.withColumn("reason", reason)
    return plays.select(
        *COPY_KEY, "seq", F.col("a").alias("clock"), F.col("b").alias("away_text"), "score",
        F.col("f").alias("home_text"), "event", "away_name", "home_name", "is_home", "period",
        "team_score", "opponent_score", "margin", "elapsed", "reason")


def kept_plays(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_copies(annotated: DataFrame) -> DataFrame:
    """One row per set-aside copy: (season, team, game_id, reason)."""
    return (annotated.where(F.col("reason").isNotNull())
            .groupBy(*COPY_KEY).agg(F.min("reason").alias("reason")))


def clean_plays(raw: DataFrame, franchises: DataFrame) -> DataFrame:
    """Typed plays of every copy that is not set aside."""
    return kept_plays(annotate_plays(raw, franchises))


def fill_period(raw: DataFrame) -> DataFrame:
    """Every raw line, banners and repeats included, with its carried period."""
    return raw.select(*COPY_KEY, "seq", carried_period().alias("period"))


def fill_score(raw: DataFrame, franchises: DataFrame) -> DataFrame:
    """The carried score of every line kept by cleaning, for copies that are not set aside."""
    return clean_plays(raw, franchises).select(*COPY_KEY, "seq", "score")


def removed_duplicates(raw: DataFrame) -> DataFrame:
    """Per copy, the lines the first-occurrence rule removes, and how many of them are plays."""
    repeats = repeat_flag(raw.select(*COPY_KEY, "seq", *LINE_FIELDS)).where(F.col("_repeat"))
    return (repeats.groupBy(*COPY_KEY)
            .agg(F.count(F.lit(1)).alias("removed"),
                 F.count(F.when(~F.coalesce(F.col("a") == "Time", F.lit(False)), 1)).alias("play_lines")))
