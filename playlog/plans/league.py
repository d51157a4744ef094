"""One log per game of the league, whichever team tracked it, and the possessions in it.

A game may be known from several copies: stored or fetched as a page, and tracked by either
team.  Every copy is cleaned without a tracked side, the newest usable one tells the game,
and both sides are named by franchise.  A copy is usable if it has plays and all their scores
and clocks can be read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions import scalars as S
from playlog.operators.dimension import small_side
from playlog.operators.ordered import first_per_key, running
from playlog.plans.clean import annotate_lines, dedup_rows, drop_banners
from playlog.plans.deliveries import season_team_names
from playlog.schemas import COPY_KEY, ELAPSED_TYPE, LINE_FIELDS
from playlog.session import stage
from playlog.sources.sinks import run_writes, write_table

GAME_KEY = ["season", "game_id"]
LEAGUE_COLUMNS = [
    *GAME_KEY, "seq", "period", "elapsed", "away_name", "home_name", "away_team", "home_team",
    "away_score", "home_score", "away_text", "home_text", "event",
]
# Where a copy comes from; of copies that arrived at the same time, the smaller number goes first.
STORED_COPY, PAGE_COPY = 0, 1


def neutral_plays(lines: DataFrame, source: int) -> DataFrame:
    """Typed plays of every usable copy in ``lines`` (newest deliveries, with ``landed_at``)."""
    lines = lines.select(*COPY_KEY, "landed_at", "seq", *LINE_FIELDS)
    plays = annotate_lines(dedup_rows(drop_banners(lines)))
    unreadable = F.max(~S.valid_score("score") | ~S.valid_clock("a")).over(Window.partitionBy(*COPY_KEY))
    away_score, home_score = S.split_score("score", F.lit(False))
    return plays.withColumn("_unreadable", unreadable).where(~F.col("_unreadable")).select(
        F.lit(source).alias("source"), *COPY_KEY, "landed_at", "seq", "period",
        S.elapsed_seconds("period", S.clock_seconds("a")).alias("elapsed"), "away_name", "home_name",
        away_score.alias("away_score"), home_score.alias("home_score"),
        F.col("b").alias("away_text"), F.col("f").alias("home_text"), "event")


def told_games(plays: DataFrame, names: DataFrame, franchises: DataFrame) -> DataFrame:
    """The copy that tells each game, with the franchise codes of both sides.

    A side is the franchise at that location, else the only one that ``names`` (see
    ``season_team_names``) gives that name in the season, else null.
    """
    copies = plays.groupBy("source", *COPY_KEY).agg(
        F.max("landed_at").alias("landed_at"), F.first("away_name").alias("away_name"), F.first("home_name").alias("home_name"))
    games = first_per_key(copies, GAME_KEY, [F.col("landed_at").desc(), "source", "team"])
    located = franchises.groupBy("location").agg(F.min("code").alias("code"))
    sole = names.groupBy("season", "name").agg(F.min("team").alias("code"), F.count("*").alias("teams")).where("teams = 1")
    for side in ("away", "home"):
        here = small_side(located.select(F.col("location").alias(f"{side}_name"), F.col("code").alias("_here")))
        then = small_side(sole.select("season", F.col("name").alias(f"{side}_name"), F.col("code").alias("_then")))
        games = (games.join(here, f"{side}_name", "left").join(then, ["season", f"{side}_name"], "left")
                 .withColumn(f"{side}_team", F.coalesce("_here", "_then")).drop("_here", "_then"))
    return games.select("source", *COPY_KEY, "away_team", "home_team")


def store_league_log(spark: SparkSession, stored: DataFrame, pages: DataFrame, franchises: DataFrame, root: str) -> DataFrame:
    """Write the league's log by season, and the games without a usable copy; return the log.

    ``stored`` and ``pages`` hold the newest delivery of every copy from stored logs and from
    fetched pages.  Both are read more than once, so pass stored tables.  All copies are cleaned
    once and staged; one row per copy then decides which of them tells its game.
    """
    plays = stage(neutral_plays(stored, STORED_COPY).unionByName(neutral_plays(pages, PAGE_COPY)), "neutral-plays")
    names = stage(season_team_names(stored, franchises), "team-names")
    games = stage(told_games(plays, names, franchises), "told-games")
    log = plays.join(small_side(games), ["source", *COPY_KEY]).select(*LEAGUE_COLUMNS)
    known = stored.select(*GAME_KEY).unionByName(pages.select(*GAME_KEY)).distinct()
    by_season = log.repartitionByRange("season", "game_id").sortWithinPartitions(*GAME_KEY, "seq").write.partitionBy("season")
    run_writes([partial(by_season.parquet, f"{root}/log"),
                partial(write_table, known.join(games, GAME_KEY, "left_anti"), f"{root}/untold")])
    return spark.read.schema(log.schema).parquet(f"{root}/log").select(*LEAGUE_COLUMNS)


def has_ball(text: str) -> F.Column:
    """Whether a side's play text shows it with the ball: a shot, a rebound or a turnover, but no technical free throw."""
    t = F.coalesce(F.col(text), F.lit(""))
    shown = t.contains(" makes ") | t.contains(" misses ")
    for start in ("Offensive rebound by ", "Defensive rebound by ", "Turnover by "):
        shown = shown | t.startswith(start)
    return shown & ~t.contains("technical free throw")


def possessions(log: DataFrame) -> DataFrame:
    """Stretches of plays in which one side has the ball, with their time span and points.

    A possession ends when the other side has the ball or the period does.  It starts where the one
    before ended, or with its period.  Every step is a window or an aggregate over the
    game, so the log is shuffled once.
    """
    order = Window.partitionBy(*GAME_KEY).orderBy("seq")

    def gain(side: str) -> F.Column:
        return F.greatest(F.col(side) - F.coalesce(F.lag(side).over(order), F.lit(0)), F.lit(0))

    away = has_ball("away_text")
    held = log.select(
        *GAME_KEY, "seq", "period", "elapsed", F.when(away, True).when(has_ball("home_text"), False).alias("away"),
        F.when(away, F.col("away_name")).otherwise(F.col("home_name")).alias("team_name"),
        F.when(away, gain("away_score")).otherwise(gain("home_score")).alias("gain")).where("away is not null")
    holder = F.struct("away", "period")
    turns = held.withColumn("_turn", (~holder.eqNullSafe(F.lag(holder).over(order))).cast("int"))
    numbered = turns.withColumn("possession_no", F.sum("_turn").over(running(GAME_KEY, ["seq"])).cast("int"))
    spans = numbered.groupBy(*GAME_KEY, "possession_no").agg(
        F.first("period").alias("period"), F.first("team_name").alias("team_name"), F.max_by("elapsed", "seq").alias("end_elapsed"),
        F.count("*").cast("int").alias("plays"), F.sum("gain").cast("int").alias("points"))
    period_start = S.elapsed_seconds(F.col("period") - 1, F.lit(0))
    opens = F.row_number().over(Window.partitionBy(*GAME_KEY, "period").orderBy("possession_no")) == 1
    before = F.lag("end_elapsed").over(Window.partitionBy(*GAME_KEY).orderBy("possession_no"))
    return spans.withColumn("start_elapsed", F.when(opens, period_start).otherwise(before).cast(ELAPSED_TYPE)).select(
        *GAME_KEY, "possession_no", "period", "team_name", "start_elapsed", "end_elapsed", "plays", "points")
