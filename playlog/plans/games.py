"""Game-level results and the analytics built on them.

``final_scores`` reduces each cleaned copy to one row; standings, splits,
streaks and head-to-head records aggregate those rows.  Per-copy measures
(leads, runs, time leading, flags) are windows over the copy key, which the
cleaned plays are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import scalars as S
from playlog.operators.dimension import small_side
from playlog.operators.ordered import first_per_key, last_per_key
from playlog.schemas import COPY_KEY

TEAM_SEASON = ["season", "team"]


def final_scores(clean: DataFrame) -> DataFrame:
    """Final score and result of each copy, from its last play by elapsed time, then seq."""
    plays = clean.withColumn("periods", F.max("period").over(Window.partitionBy(*COPY_KEY)))
    last = last_per_key(plays, COPY_KEY, ["elapsed", "seq"])
    return last.select(
        *COPY_KEY, S.game_date("game_id").alias("game_date"),
        F.when(F.col("is_home"), F.col("away_name")).otherwise(F.col("home_name")).alias("opponent_name"),
        "is_home", "team_score", "opponent_score", "margin", "periods",
        (F.col("periods") > 4).alias("overtime"),
        F.when(F.col("margin") > 0, "W").when(F.col("margin") < 0, "L").otherwise("T").alias("result"),
    )


def season_standings(finals: DataFrame) -> DataFrame:
    """Record and points per tracked team-season; untracked games are absent."""
    return (finals.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("result") == "W", 1)).alias("wins"),
        F.count(F.when(F.col("result") == "L", 1)).alias("losses"),
        F.count(F.when(F.col("result") == "T", 1)).alias("ties"),
        F.sum("team_score").cast("bigint").alias("points_for"),
        F.sum("opponent_score").cast("bigint").alias("points_against"),
        F.avg("margin").alias("avg_margin"))
        .withColumn("win_pct", F.col("wins") / F.col("games")))


def one_copy_per_game(df: DataFrame) -> DataFrame:
    """Keep, per season and game_id, the copy whose team sorts first."""
    return first_per_key(df, ["season", "game_id"], ["team"])


def game_pairs(finals: DataFrame, franchises: DataFrame) -> DataFrame:
    """One row per game: both franchises and the margin of the first-sorting one.

    A game is its game_id, taken from the copy whose team sorts first; the
    opponent is the franchise whose location is the opponent's name.  Games
    with no such franchise are left out.
    """
    games = one_copy_per_game(finals)
    codes = small_side(franchises.select(F.col("location").alias("opponent_name"),
                                         F.col("code").alias("opponent")))
    games = games.join(codes, "opponent_name", "inner")
    first_is_team = F.col("team") <= F.col("opponent")
    return games.select(
        "season", "game_id", "game_date",
        F.least("team", "opponent").alias("team_a"), F.greatest("team", "opponent").alias("team_b"),
        F.when(first_is_team, F.col("margin")).otherwise(-F.col("margin")).alias("margin_a"),
    )


def head_to_head(finals: DataFrame, franchises: DataFrame) -> DataFrame:
    pairs = game_pairs(finals, franchises)
    return pairs.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("margin_a") > 0, 1)).alias("wins_a"),
        F.count(F.when(F.col("margin_a") < 0, 1)).alias("wins_b"),
        F.sum("margin_a").cast("bigint").alias("margin_a"))


def overtime_games(finals: DataFrame) -> DataFrame:
    """Distinct games per season by number of overtimes."""
    games = one_copy_per_game(finals)
    return (games.groupBy("season", (F.col("periods") - 4).alias("overtimes"))
            .agg(F.count(F.lit(1)).alias("games")))


def home_away_splits(finals: DataFrame) -> DataFrame:
    venue = F.when(F.col("is_home"), "home").otherwise("away")
    return finals.groupBy(*TEAM_SEASON, venue.alias("venue")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("result") == "W", 1)).alias("wins"),
        F.count(F.when(F.col("result") == "L", 1)).alias("losses"),
        F.avg("margin").alias("avg_margin"))


def period_gains(clean: DataFrame) -> DataFrame:
    """Margin gained within each period: its last play's margin minus the previous period's."""
    ends = (clean.groupBy(*COPY_KEY, "period")
            .agg(F.max_by("margin", "seq").alias("end_margin")))
    w = Window.partitionBy(*COPY_KEY).orderBy("period")
    start = F.coalesce(F.lag("end_margin").over(w), F.lit(0))
    return (ends.withColumn("start_margin", start)
            .withColumn("gain", F.col("end_margin") - F.col("start_margin"))
            .select(*COPY_KEY, "period", "start_margin", "end_margin", "gain"))


def quarter_scoring_splits(clean: DataFrame) -> DataFrame:
    """Points for and against per period and tracked team-season.

    Per copy and period, points are the scores of the period's last play (by
    seq) minus those of the previous period's last play (0-0 before period 1);
    they are then summed and averaged over the copies that reached the period.
    """
    ends = clean.groupBy(*COPY_KEY, "period").agg(
        F.max_by(F.struct("team_score", "opponent_score"), "seq").alias("_end"))
    w = Window.partitionBy(*COPY_KEY).orderBy("period")
    per_copy = ends.select(
        *COPY_KEY, "period",
        (F.col("_end.team_score") - F.coalesce(F.lag("_end.team_score").over(w), F.lit(0))).alias("pf"),
        (F.col("_end.opponent_score") - F.coalesce(F.lag("_end.opponent_score").over(w), F.lit(0)))
        .alias("pa"))
    return per_copy.groupBy("season", "team", "period").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("pf").cast("bigint").alias("points_for"),
        F.sum("pa").cast("bigint").alias("points_against"),
        F.avg("pf").alias("avg_for"),
        F.avg("pa").alias("avg_against"))


def lead_change_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(*COPY_KEY).agg(
        F.count(F.when(F.col("event") == "Lead change", 1)).alias("lead_changes"),
        F.count(F.when(F.col("event") == "Tie", 1)).alias("ties"))


def _with_previous_scores(clean: DataFrame) -> DataFrame:
    """Each play with the previous play's scores in seq order (the first compares with 0-0)."""
    w = Window.partitionBy(*COPY_KEY).orderBy("seq")
    return (clean.withColumn("prev_team_score", F.coalesce(F.lag("team_score").over(w), F.lit(0)))
            .withColumn("prev_opponent_score", F.coalesce(F.lag("opponent_score").over(w), F.lit(0))))


def verify_flags(clean: DataFrame) -> DataFrame:
    """Plays whose Tie / Lead change flag disagrees with the flag the scores imply."""
    parts = F.split("score", "-")
    lead = F.signum(F.get(parts, 0).try_cast("int") - F.get(parts, 1).try_cast("int")).cast("int")
    order = Window.partitionBy(*COPY_KEY).orderBy("seq")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    plays = (clean.withColumn("_lead", lead)
             .withColumn("_prev_score", F.coalesce(F.lag("score").over(order), F.lit("0-0")))
             .withColumn("_prev_lead", F.coalesce(F.lag("_lead").over(order), F.lit(0)))
             .withColumn("_last_leader", F.last(F.when(F.col("_lead") != 0, F.col("_lead")),
                                                ignorenulls=True).over(before)))
    scoring = F.col("score") != F.col("_prev_score")
    expected = (F.when(scoring & (F.col("_lead") == 0) & (F.col("_prev_lead") != 0), F.lit("Tie"))
                .when(scoring & (F.col("_lead") != 0) & F.col("_last_leader").isNotNull()
                      & (F.col("_lead") != F.col("_last_leader")), F.lit("Lead change")))
    plays = plays.withColumn("expected_event", expected)
    return (plays.where(~F.col("event").eqNullSafe(F.col("expected_event")))
            .select(*COPY_KEY, "seq", "score", "event", "expected_event"))


def largest_leads(clean: DataFrame) -> DataFrame:
    """Largest lead and deficit of each copy and the elapsed time each was first reached."""
    w = Window.partitionBy(*COPY_KEY)
    plays = (clean.withColumn("_hi", F.max("margin").over(w))
             .withColumn("_lo", F.min("margin").over(w)))
    order = F.struct("elapsed", "seq")
    agg = plays.groupBy(*COPY_KEY).agg(
        F.greatest(F.max("_hi"), F.lit(0)).alias("largest_lead"),
        F.min_by("elapsed", F.when(F.col("margin") == F.col("_hi"), order)).alias("_lead_at"),
        F.greatest(-F.min("_lo"), F.lit(0)).alias("largest_deficit"),
        F.min_by("elapsed", F.when(F.col("margin") == F.col("_lo"), order)).alias("_deficit_at"))
    return agg.select(
        *COPY_KEY, "largest_lead",
        F.when(F.col("largest_lead") > 0, F.col("_lead_at")).alias("lead_elapsed"),
        "largest_deficit",
        F.when(F.col("largest_deficit") > 0, F.col("_deficit_at")).alias("deficit_elapsed"))


def comeback_wins(leads: DataFrame, finals: DataFrame, min_deficit: int = 10) -> DataFrame:
    """Wins after trailing by at least ``min_deficit`` points."""
    return (leads.join(finals, COPY_KEY)
            .where((F.col("result") == "W") & (F.col("largest_deficit") >= min_deficit))
            .select(*COPY_KEY, "largest_deficit", "deficit_elapsed", "margin", "opponent_name"))


def scoring_runs(clean: DataFrame) -> DataFrame:
    """Longest unanswered run for and against the tracked team.

    Scoring plays are taken in seq order; a run is a maximal stretch of
    consecutive scoring plays in which only one side scores (gaps and islands
    over two row numbers).
    """
    plays = _with_previous_scores(clean)
    rose_for = F.col("team_score") > F.col("prev_team_score")
    rose_against = F.col("opponent_score") > F.col("prev_opponent_score")
    side = (F.when(rose_for & rose_against, F.lit("both"))
            .when(rose_for, F.lit("for")).when(rose_against, F.lit("against")))
    gain = (F.when(side == "for", F.col("team_score") - F.col("prev_team_score"))
            .when(side == "against", F.col("opponent_score") - F.col("prev_opponent_score")))
    scoring = plays.withColumn("_side", side).withColumn("_gain", gain).where(F.col("_side").isNotNull())
    by_copy = Window.partitionBy(*COPY_KEY).orderBy("seq")
    by_side = Window.partitionBy(*COPY_KEY, "_side").orderBy("seq")
    scoring = scoring.withColumn("_island", F.row_number().over(by_copy) - F.row_number().over(by_side))
    runs = (scoring.where(F.col("_side") != "both")
            .groupBy(*COPY_KEY, "_side", "_island").agg(F.sum("_gain").alias("_points")))
    best = runs.groupBy(*COPY_KEY).agg(
        F.max(F.when(F.col("_side") == "for", F.col("_points"))).alias("best_run_for"),
        F.max(F.when(F.col("_side") == "against", F.col("_points"))).alias("best_run_against"))
    copies = clean.select(*COPY_KEY).distinct()
    return (copies.join(best, COPY_KEY, "left")
            .select(*COPY_KEY,
                    F.coalesce("best_run_for", F.lit(0)).cast("int").alias("best_run_for"),
                    F.coalesce("best_run_against", F.lit(0)).cast("int").alias("best_run_against")))


def clutch_games(clean: DataFrame, finals: DataFrame) -> DataFrame:
    """Copies within five points at some play of the last five minutes of regulation."""
    clutch = clean.where((F.col("period") == 4) & F.col("elapsed").between(2580, 2880)
                         & (F.abs("margin") <= 5))
    counts = clutch.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("clutch_plays"))
    return counts.join(finals.select(*COPY_KEY, F.col("margin").alias("final_margin")), COPY_KEY)


def buzzer_scores(clean: DataFrame) -> DataFrame:
    """Points scored on plays at 0:00.0, with the side that scored."""
    plays = _with_previous_scores(clean)
    rise = (F.col("team_score") + F.col("opponent_score")
            - F.col("prev_team_score") - F.col("prev_opponent_score"))
    return (plays.where((F.col("clock") == "0:00.0") & (rise > 0))
            .select(*COPY_KEY, "seq", "period", rise.cast("int").alias("points"),
                    (F.col("team_score") > F.col("prev_team_score")).alias("by_team")))


def time_leading(clean: DataFrame) -> DataFrame:
    """Seconds spent leading, trailing and tied; the margin holds from one play to the next."""
    order = Window.partitionBy(*COPY_KEY).orderBy("elapsed", "seq")
    plays = (clean.withColumn("_next", F.lead("elapsed").over(order))
             .withColumn("_first", F.row_number().over(order) == 1))
    held = F.coalesce(F.col("_next") - F.col("elapsed"), F.lit(0))
    opening = F.when(F.col("_first"), F.col("elapsed")).otherwise(F.lit(0))
    dec = "decimal(7,1)"
    agg = plays.groupBy(*COPY_KEY).agg(
        F.sum(F.when(F.col("margin") > 0, held).otherwise(0)).alias("leading"),
        F.sum(F.when(F.col("margin") < 0, held).otherwise(0)).alias("trailing"),
        F.sum(F.when(F.col("margin") == 0, held).otherwise(0) + opening).alias("tied"))
    return agg.select(*COPY_KEY, *[F.col(c).cast(dec).alias(c) for c in ("leading", "trailing", "tied")])


def scoring_by_minute(clean: DataFrame) -> DataFrame:
    """Points for and against per team-season and minute of game time."""
    plays = _with_previous_scores(clean)
    gain_for = F.greatest(F.col("team_score") - F.col("prev_team_score"), F.lit(0))
    gain_against = F.greatest(F.col("opponent_score") - F.col("prev_opponent_score"), F.lit(0))
    minute = F.floor(F.col("elapsed") / 60).cast("int")
    return plays.groupBy(*TEAM_SEASON, minute.alias("minute_no")).agg(
        F.sum(gain_for).cast("bigint").alias("points_for"),
        F.sum(gain_against).cast("bigint").alias("points_against"))


def win_probability_table(clean: DataFrame, finals: DataFrame) -> DataFrame:
    """Share of wins given the margin at the end of each regulation minute."""
    decided = finals.where(F.col("result").isin("W", "L")).select(*COPY_KEY, "result")
    plays = (clean.where(F.col("elapsed") < 2880)
             .withColumn("minute_no", F.floor(F.col("elapsed") / 60).cast("int")))
    last = (plays.groupBy(*COPY_KEY, "minute_no")
            .agg(F.max_by("margin", F.struct("elapsed", "seq")).alias("margin")))
    last = last.join(decided, COPY_KEY)
    clipped = F.least(F.greatest(F.col("margin"), F.lit(-20)), F.lit(20))
    return (last.groupBy("minute_no", clipped.alias("margin")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("result") == "W", 1)).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("games")))


def halftime_records(quarter_margins: DataFrame, finals: DataFrame) -> DataFrame:
    """Record by half-time state: ahead, behind or level after the second quarter."""
    q2 = quarter_margins.where(F.col("Q2").isNotNull()).select(
        "season", "team", F.col("id").alias("game_id"), "Q2")
    joined = q2.join(finals, COPY_KEY)
    state = F.when(F.col("Q2") > 0, "ahead").when(F.col("Q2") < 0, "behind").otherwise("level")
    return joined.groupBy(*TEAM_SEASON, state.alias("state")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("result") == "W", 1)).alias("wins"),
        F.count(F.when(F.col("result") == "L", 1)).alias("losses"))


def quarter_margin_averages(quarter_margins: DataFrame) -> DataFrame:
    return quarter_margins.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(q).alias(f"avg_{q.lower()}") for q in ("Q1", "Q2", "Q3", "Q4")])


def side_consistency(finals: DataFrame, quarter_margins: DataFrame) -> DataFrame:
    """For games held by two copies, whether their margins mirror each other."""
    qm = quarter_margins.select("season", "team", F.col("id").alias("game_id"), "Q1", "Q2", "Q3", "Q4")
    copies = finals.select(*COPY_KEY, "margin").join(qm, COPY_KEY, "left")
    per_game = copies.groupBy("season", "game_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min_by(F.struct("team", "margin", "Q1", "Q2", "Q3", "Q4"), "team").alias("a"),
        F.max_by(F.struct("team", "margin", "Q1", "Q2", "Q3", "Q4"), "team").alias("b"))
    mirrored = F.col("a.margin") == -F.col("b.margin")
    for q in ("Q1", "Q2", "Q3", "Q4"):
        both_null = F.col(f"a.{q}").isNull() & F.col(f"b.{q}").isNull()
        mirrored = mirrored & (both_null | F.coalesce(F.col(f"a.{q}") + F.col(f"b.{q}") == 0, F.lit(False)))
    return (per_game.where(F.col("_copies") == 2)
            .select("season", "game_id", F.col("a.team").alias("team_a"), F.col("b.team").alias("team_b"),
                    F.col("a.margin").alias("margin_a"), F.col("b.margin").alias("margin_b"),
                    mirrored.alias("consistent")))


def team_code_mismatches(clean: DataFrame) -> DataFrame:
    """Franchises whose home game ids carry another code than their own."""
    home = clean.where(F.col("is_home")).select("team", "game_id").distinct()
    home = home.withColumn("id_code", F.expr("substring(game_id, 10)"))
    return (home.where(F.col("id_code") != F.col("team"))
            .groupBy("team", "id_code").agg(F.countDistinct("game_id").alias("games")))


def _ordered_season(finals: DataFrame):
    return Window.partitionBy(*TEAM_SEASON).orderBy("game_date", "game_id")


def rolling_form(finals: DataFrame) -> DataFrame:
    """Wins over each team's last ten tracked games, after every game."""
    order = _ordered_season(finals)
    last10 = order.rowsBetween(-9, Window.currentRow)
    return finals.select(
        *COPY_KEY, F.row_number().over(order).alias("game_no"),
        F.count(F.lit(1)).over(last10).cast("int").alias("games_last10"),
        F.sum(F.when(F.col("result") == "W", 1).otherwise(0)).over(last10).cast("int").alias("wins_last10"))


def win_streaks(finals: DataFrame) -> DataFrame:
    """Longest winning and losing runs and the run ending at the last game."""
    order = _ordered_season(finals)
    by_result = Window.partitionBy(*TEAM_SEASON, "result").orderBy("game_date", "game_id")
    games = (finals.withColumn("_n", F.row_number().over(order))
             .withColumn("_island", F.col("_n") - F.row_number().over(by_result)))
    runs = games.groupBy(*TEAM_SEASON, "result", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.max("_n").alias("_end"))
    last_game = games.groupBy(*TEAM_SEASON).agg(F.max("_n").alias("_last"))
    runs = runs.join(last_game, TEAM_SEASON)
    closing = F.when(F.col("_end") == F.col("_last"),
                     F.when(F.col("result") == "W", F.col("_len"))
                     .when(F.col("result") == "L", -F.col("_len")).otherwise(0))
    return runs.groupBy(*TEAM_SEASON).agg(
        F.coalesce(F.max(F.when(F.col("result") == "W", F.col("_len"))), F.lit(0)).cast("int").alias("longest_win"),
        F.coalesce(F.max(F.when(F.col("result") == "L", F.col("_len"))), F.lit(0)).cast("int").alias("longest_loss"),
        F.coalesce(F.max(closing), F.lit(0)).cast("int").alias("current_streak"))


def rest_day_results(finals: DataFrame) -> DataFrame:
    """Record and average margin of each tracked team-season by days since its previous game.

    Consecutive days, and a second game on one day, are no rest.  First games and games
    without a date are left out.
    """
    dated = finals.where(F.col("game_date").isNotNull())
    apart = F.datediff("game_date", F.lag("game_date").over(_ordered_season(dated)))
    rested = dated.withColumn("rest_days", F.greatest(apart - 1, F.lit(0) * apart)).where("rest_days is not null")
    won = {name: F.count(F.when(F.col("result") == result, 1)).alias(name)
           for name, result in (("wins", "W"), ("losses", "L"), ("ties", "T"))}
    return rested.groupBy(*TEAM_SEASON, "rest_days").agg(
        F.count("*").alias("games"), *won.values(), F.avg("margin").alias("avg_margin"))


def audit_plays(clean: DataFrame) -> DataFrame:
    """Plays whose clock or score contradicts the play before: one row per play and problem.

    The clock may not go back, no score may go down, and no play is worth more than three points.
    """
    order = Window.partitionBy(*COPY_KEY).orderBy("seq")
    before = {name: F.lag(name).over(order).alias(f"previous_{name}")
              for name in ("seq", "elapsed", "team_score", "opponent_score")}
    plays = clean.select(*COPY_KEY, *before, *before.values())
    gains = [F.col(name) - F.col(f"previous_{name}") for name in ("team_score", "opponent_score")]
    problems = F.array_compact(F.array(
        F.when(F.col("elapsed") < F.col("previous_elapsed"), "clock back"),
        F.when((gains[0] < 0) | (gains[1] < 0), "score down"),
        F.when((gains[0] > 3) | (gains[1] > 3), "score jump")))
    return plays.select(*COPY_KEY, "seq", F.explode(problems).alias("problem"), "previous_seq")
