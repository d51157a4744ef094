"""Points over whole careers: scorers named in play texts matched to the players linked in pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORER_KEY = ["season", "game_id", "scorer"]


def scorer_points(log: DataFrame) -> DataFrame:
    """Points of every named scorer per game: (season, game_id, scorer, points).

    Both sides' texts count.  A made shot tells its kind after the first ' makes '; the text
    before it is the scorer's name, without white space (U+00A0 included) around it.
    """
    texts = log.select("season", "game_id", F.explode(F.array("away_text", "home_text")).alias("text")).where("contains(text, ' makes ')")
    after = F.expr("substr(text, instr(text, ' makes ') + 7)")
    points = F.when(after.startswith("3-pt"), 3).when(after.startswith("2-pt"), 2).when(after.contains("free throw"), 1)
    scorer = F.regexp_replace(F.substring_index("text", " makes ", 1), r"(?U)^\s+|\s+$", "")
    shots = texts.select("season", "game_id", scorer.alias("scorer"), points.alias("points")).where("points is not null")
    return shots.groupBy(*SCORER_KEY).agg(F.sum("points").alias("points"))


def identify_scorers(scored: DataFrame, directory: DataFrame) -> DataFrame:
    """``scored`` with ``player_id``: the only player listed under the scorer's name, null if there is none.

    Of several players with one name, it is the only one whose listed seasons include the game's.
    Names are resolved once per season by an aggregate, so a common name never gathers its shots.
    """
    listed = directory.select(F.col("name").alias("scorer"), "player_id", "first_season", "last_season")
    plays_then = F.col("season").between(F.col("first_season"), F.col("last_season"))
    found = scored.select("season", "scorer").distinct().join(listed, "scorer").groupBy("season", "scorer").agg(
        F.count("*").alias("named"), F.min("player_id").alias("_named"),
        F.count_if(plays_then).alias("active"), F.min(F.when(plays_then, F.col("player_id"))).alias("_active"))
    player = F.when(F.col("named") == 1, F.col("_named")).when(F.col("active") == 1, F.col("_active"))
    return scored.join(found.select("season", "scorer", player.alias("player_id")), ["season", "scorer"], "left")


def career_scoring(identified: DataFrame) -> DataFrame:
    """Seasons, games and points per player, all names and teams together."""
    games = identified.where("player_id is not null").groupBy("player_id", "season", "game_id").agg(F.sum("points").alias("points"))
    seasons = games.groupBy("player_id", "season").agg(F.count("*").alias("games"), F.sum("points").alias("points"))
    return seasons.groupBy("player_id").agg(
        F.count("*").alias("seasons"), F.sum("games").alias("games"), F.sum("points").alias("points"))


def unmatched_scorers(identified: DataFrame) -> DataFrame:
    """Scorers who are no listed player, with their points per season."""
    return identified.where("player_id is null").groupBy("season", "scorer").agg(F.sum("points").alias("points"))
