"""The six score-progression reports of every game copy.

* ``plays_report``            every play, in game-time order
* ``score_timeline``          first play of each distinct score plus the last play
* ``quarter_checkpoints``     quarter-start plays and the recorded game end
* ``quarter_margins``         cumulative margin after each regulation quarter
* ``midquarter_checkpoints``  quarter starts, one mid-period sample per period, game end
* ``margin_series``           the margins at the mid-quarter checkpoints, comma-joined

The checkpoint reports pick rows from several rules ("branches") and keep one
row per distinct content, the lowest branch winning.  Instead of a union of
separately computed branches, each play is flagged for every branch in one
window pass over the copy key and the lowest flag is its branch; the plays are
already partitioned by copy, so none of this shuffles again.

Every report takes clean plays or, to share that pass among several reports,
plays that ``flag_plays`` has flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import scalars as S
from playlog.operators.dimension import small_side
from playlog.operators.ordered import first_per_key, last_per_key, row_before_first_match
from playlog.schemas import (COPY_KEY, MARGIN_SERIES_COLUMNS, PLAYS_REPORT_COLUMNS,
                             QUARTER_MARGIN_COLUMNS, SCORE_TIMELINE_COLUMNS)
from playlog.session import spread_by

START_CLOCK = "12:00.0"
END_CLOCK = "0:00.0"
MID_PERIOD_PREFIX = "5:"
QUARTER_BOUNDARIES = {"Q1": 720, "Q2": 1440, "Q3": 2160, "Q4": 2880}

# Internal columns that identify a report row's content (everything but pos).
CONTENT = ["season", "team", "game_id", "clock", "score", "event", "period", "team_score",
           "opponent_score", "margin", "elapsed", "notes", "opponent_name"]


def with_notes(clean: DataFrame) -> DataFrame:
    """Clean plays plus the tracked side's text and the opponent's name.

    Notes is the tracked side's text, or the other side's when it is null; a
    blank cell holds U+00A0 and so counts as present.
    """
    own = F.when(F.col("is_home"), F.col("home_text")).otherwise(F.col("away_text"))
    other = F.when(F.col("is_home"), F.col("away_text")).otherwise(F.col("home_text"))
    opponent = F.when(F.col("is_home"), F.col("away_name")).otherwise(F.col("home_name"))
    return clean.withColumn("notes", F.coalesce(own, other)).withColumn("opponent_name", opponent)


def _report_projection(df: DataFrame) -> DataFrame:
    return df.select(
        "season", "team", F.col("game_id").alias("id"), "pos",
        F.col("clock").alias("Time"), F.col("score").alias("Score"), F.col("event").alias("Event"),
        F.col("period").alias("Quarter"), F.col("team_score").alias("TeamScore"),
        F.col("opponent_score").alias("OpponentScore"), F.col("margin").alias("PointDifference"),
        F.col("elapsed").cast("double").alias("ElapsedTime"), F.col("notes").alias("Notes"),
        F.col("opponent_name").alias("OpponentName"),
    )


def game_time_order(plays: DataFrame) -> DataFrame:
    """Number each copy's plays from 1 by elapsed time, then line order."""
    w = Window.partitionBy(*COPY_KEY).orderBy("elapsed", "seq")
    return plays.withColumn("pos", F.row_number().over(w))


def plays_report(clean: DataFrame) -> DataFrame:
    ordered = clean if "pos" in clean.columns else game_time_order(with_notes(clean))
    return _report_projection(ordered).select(*PLAYS_REPORT_COLUMNS)


# --- single-rule pickers -------------------------------------------------------------------

def period_starts(clean: DataFrame) -> DataFrame:
    """First 12:00.0 play of each period; overtimes open at 5:00.0 and have none."""
    return first_per_key(clean.where(F.col("clock") == START_CLOCK), [*COPY_KEY, "period"], ["seq"])


def period_ends(clean: DataFrame) -> DataFrame:
    """First 0:00.0 play of each period; later plays at 0:00.0 are not reflected."""
    return first_per_key(clean.where(F.col("clock") == END_CLOCK), [*COPY_KEY, "period"], ["seq"])


def game_end(clean: DataFrame) -> DataFrame:
    """The period end of the last period that has one."""
    return last_per_key(period_ends(clean), COPY_KEY, ["elapsed", "seq"])


def midperiod_sample(clean: DataFrame) -> DataFrame:
    """The play before each period's first '5:' clock, ordered by clock text descending.

    When that clock comes first the position wraps to the period's last play in
    that order; a period with no '5:' clock has no sample.
    """
    return row_before_first_match(clean, [*COPY_KEY, "period"], [F.col("clock").desc(), "seq"],
                                  F.col("clock").startswith(MID_PERIOD_PREFIX))


def first_per_score(clean: DataFrame) -> DataFrame:
    """The earliest play of each distinct score string."""
    return first_per_key(clean, [*COPY_KEY, "score"], ["elapsed", "seq"])


def last_play(clean: DataFrame) -> DataFrame:
    """The last play of each copy by elapsed time, then line order."""
    return last_per_key(clean, COPY_KEY, ["elapsed", "seq"])


# --- flag passes ------------------------------------------------------------------------------

# The flags from which each report picks its rows, the ones of lower branches first.
QUARTER_BRANCHES = ["_is_start", "_is_game_end"]
MIDQUARTER_BRANCHES = ["_is_start", "_is_mid", "_is_game_end"]
TIMELINE_BRANCHES = ["_is_last", "_is_first_score"]


def flag_plays(clean: DataFrame) -> DataFrame:
    """All plays in game-time order with their notes and the flags of every report."""
    return flag_spread_plays(spread_by(clean, COPY_KEY))


def flag_spread_plays(plays: DataFrame) -> DataFrame:
    """``flag_plays`` for plays that are spread by copy already, as cleaning leaves them."""
    return _flags(game_time_order(with_notes(plays)))


def _flagged(plays: DataFrame) -> DataFrame:
    return plays if "_is_start" in plays.columns else _flags(with_notes(plays))


def _flags(plays: DataFrame) -> DataFrame:
    """Per play: is it a period start, the game end, a mid-period sample, last, first of its score."""
    copy = Window.partitionBy(*COPY_KEY)
    by_period = Window.partitionBy(*COPY_KEY, "period")
    text_order = by_period.orderBy(F.col("clock").desc(), "seq")
    latest = F.struct("elapsed", "seq")
    # In this order the windows by period share one sort, and so do those by copy.
    flagged = plays.withColumn("_last", F.max(latest).over(copy)).withColumn("_tpos", F.row_number().over(text_order))
    flagged = flagged.withColumns({
        "_first_start": F.min(F.when(F.col("clock") == START_CLOCK, F.col("seq"))).over(by_period),
        "_first_end": F.min(F.when(F.col("clock") == END_CLOCK, F.col("seq"))).over(by_period),
        "_tn": F.count(F.lit(1)).over(by_period),
        "_t": F.min(F.when(F.col("clock").startswith(MID_PERIOD_PREFIX), F.col("_tpos"))).over(by_period)})
    target = F.when(F.col("_t") == 1, F.col("_tn")).otherwise(F.col("_t") - 1)
    flagged = flagged.withColumns({
        "_is_start": F.coalesce(F.col("seq") == F.col("_first_start"), F.lit(False)),
        "_is_period_end": F.coalesce(F.col("seq") == F.col("_first_end"), F.lit(False)),
        "_is_mid": F.coalesce(F.col("_tpos") == target, F.lit(False)),
        "_is_last": latest == F.col("_last")})
    last_end = F.max(F.when(F.col("_is_period_end"), latest)).over(copy)
    first_of_score = F.min(latest).over(Window.partitionBy(*COPY_KEY, "score"))
    return (flagged.withColumn("_is_game_end", F.coalesce(latest == last_end, F.lit(False)))
            .withColumn("_is_first_score", latest == first_of_score)
            .drop("_last", "_tpos", "_tn", "_t", "_first_start", "_first_end"))


def _distinct_content(picked: DataFrame) -> DataFrame:
    """One row per distinct content within a copy, lowest branch (then seq) kept."""
    w = Window.partitionBy(*CONTENT).orderBy("branch", "seq")
    return picked.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def _picked(plays: DataFrame, branches: list[str]) -> DataFrame:
    """Rows flagged by any of ``branches``; ``branch`` is the position of the first flag that holds."""
    branch = None
    for i, flag in reversed(list(enumerate(branches))):
        branch = F.when(F.col(flag), F.lit(i)) if branch is None else \
            F.when(F.col(flag), F.lit(i)).otherwise(branch)
    picked = plays.withColumn("branch", branch).where(F.col("branch").isNotNull())
    return _distinct_content(picked)


def quarter_checkpoint_rows(clean: DataFrame) -> DataFrame:
    """Quarter starts (branch 0) and the game end (branch 1), numbered by elapsed, branch, seq."""
    rows = _picked(_flagged(clean), QUARTER_BRANCHES)
    w = Window.partitionBy(*COPY_KEY).orderBy("elapsed", "branch", "seq")
    return rows.withColumn("pos", F.row_number().over(w))


def quarter_checkpoints(clean: DataFrame) -> DataFrame:
    return _report_projection(quarter_checkpoint_rows(clean)).select(*PLAYS_REPORT_COLUMNS)


def quarter_margins(clean: DataFrame) -> DataFrame:
    """Margins at the four regulation boundaries, one row per copy with any of them."""
    rows = quarter_checkpoint_rows(clean).where(F.col("elapsed").isin(*QUARTER_BOUNDARIES.values()))
    rank = F.struct("branch", "seq")
    quarters = [F.min_by(F.col("margin"), F.when(F.col("elapsed") == at, rank)).cast("double").alias(q)
                for q, at in QUARTER_BOUNDARIES.items()]
    return (rows.groupBy(*COPY_KEY, "opponent_name").agg(*quarters)
            .select("season", "team", F.col("game_id").alias("id"),
                    F.col("opponent_name").alias("OpponentName"), *QUARTER_BOUNDARIES.keys())
            .select(*QUARTER_MARGIN_COLUMNS))


def midquarter_checkpoint_rows(clean: DataFrame) -> DataFrame:
    """Starts (branch 0), mid-period samples (1) and the game end (2), by period and clock text."""
    rows = _picked(_flagged(clean), MIDQUARTER_BRANCHES)
    w = Window.partitionBy(*COPY_KEY).orderBy("period", F.col("clock").desc(), "branch", "seq")
    return rows.withColumn("pos", F.row_number().over(w))


def midquarter_checkpoints(clean: DataFrame) -> DataFrame:
    return _report_projection(midquarter_checkpoint_rows(clean)).select(*PLAYS_REPORT_COLUMNS)


def margin_series(clean: DataFrame) -> DataFrame:
    """Mid-quarter checkpoint margins comma-joined by elapsed time, then period, then branch."""
    rows = midquarter_checkpoint_rows(clean)
    points = F.array_sort(F.collect_list(F.struct("elapsed", "period", "branch", "seq", "margin")))
    return (rows.groupBy(*COPY_KEY, "opponent_name")
            .agg(points.alias("_points"))
            .select("season", "team", F.col("game_id").alias("id"),
                    F.col("opponent_name").alias("OpponentName"),
                    F.array_join(F.transform("_points", lambda p: p["margin"].cast("string")), ",")
                    .alias("Diffs"))
            .select(*MARGIN_SERIES_COLUMNS))


def score_timeline(clean: DataFrame, franchises: DataFrame) -> DataFrame:
    """The last play (branch 0) and each score's first play (branch 1), with chart codes.

    Events become 'T' and 'LC'; the copy's last row in timeline order gets
    'F'.  The opponent is the franchise code of the opponent's location, null
    when no franchise has it.
    """
    rows = _picked(_flagged(clean), TIMELINE_BRANCHES)
    order = Window.partitionBy(*COPY_KEY).orderBy("elapsed", "branch", "seq")
    rows = rows.withColumn("pos", F.row_number().over(order))
    highest = F.max("pos").over(Window.partitionBy(*COPY_KEY))
    rows = rows.withColumn("event", F.when(F.col("pos") == highest, F.lit("F"))
                           .otherwise(S.event_code("event")))
    codes = small_side(franchises.select(F.col("location").alias("opponent_name"),
                                         F.col("code").alias("opponent")))
    rows = rows.join(codes, "opponent_name", "left")
    return rows.select(
        "season", "team", F.col("game_id").alias("id"), "pos", "event",
        F.col("team_score").alias("TeamScore"), F.col("opponent_score").alias("opponentScore"),
        F.col("margin").alias("pointDifference"), F.col("elapsed").cast("double").alias("elapsedTime"),
        "opponent",
    ).select(*SCORE_TIMELINE_COLUMNS)
