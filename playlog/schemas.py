"""Column names and schemas shared by the jobs.

A game *copy* is one tracked team's log of one game; its key is
``(season, team, game_id)``, never ``game_id`` alone, because a game tracked by
both of its teams appears twice with opposite margins.
"""

from __future__ import annotations

from pyspark.sql import types as T

COPY_KEY = ["season", "team", "game_id"]
LINE_FIELDS = ["a", "b", "c", "d", "e", "f", "event"]

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("season", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in LINE_FIELDS],
])

DELIVERED_LINE_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields + [T.StructField("landed_at", T.TimestampNTZType())])

# Stored beside each line: of deliveries that arrived at the same time, the one with the larger value is kept.
PRECEDENCE = "precedence"
STORED_LINE_SCHEMA = T.StructType(
    DELIVERED_LINE_SCHEMA.fields + [T.StructField(PRECEDENCE, T.ArrayType(T.LongType()))])

ELAPSED_TYPE = T.DecimalType(6, 1)

CLEAN_COLUMNS = [
    "season", "team", "game_id", "seq", "clock", "away_text", "score", "home_text",
    "event", "away_name", "home_name", "is_home", "period", "team_score",
    "opponent_score", "margin", "elapsed",
]

# Report columns, named as the score-progression charts expect them.
PLAYS_REPORT_COLUMNS = [
    "season", "team", "id", "pos", "Time", "Score", "Event", "Quarter", "TeamScore",
    "OpponentScore", "PointDifference", "ElapsedTime", "Notes", "OpponentName",
]

SCORE_TIMELINE_COLUMNS = [
    "season", "team", "id", "pos", "event", "TeamScore", "opponentScore",
    "pointDifference", "elapsedTime", "opponent",
]
QUARTER_MARGIN_COLUMNS = ["season", "team", "id", "OpponentName", "Q1", "Q2", "Q3", "Q4"]
MARGIN_SERIES_COLUMNS = ["season", "team", "id", "OpponentName", "Diffs"]

# Play-by-play page url and schedule page url, relative to the archive's base.
DEFAULT_ARCHIVE_BASE = "https://hoops-archive.example"
