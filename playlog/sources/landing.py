"""Landed raw game files: whole CSV bodies turned into numbered lines.

A landed file is one row ``(path, landed_at, body)``.  Splitting happens in
Spark: ``posexplode`` over the CRLF-separated body keeps each line's position,
so line numbers come from the file itself, never from row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.ordered import first_per_key
from playlog.schemas import LINE_FIELDS

LINE_BREAK = "\r\n"


def with_copy_key(landing: DataFrame) -> DataFrame:
    """season, team and game_id from a ``landing/{season}/{team}/{game_id}.csv`` path."""
    parts = F.split(F.col("path"), "/")
    return landing.select(
        "path", "landed_at", "body",
        F.get(parts, 1).alias("season"),
        F.get(parts, 2).alias("team"),
        F.regexp_replace(F.get(parts, 3), r"\.csv$", "").alias("game_id"),
        F.col("body").endswith("\n").alias("complete"),
    )


def incomplete_files(landing: DataFrame) -> DataFrame:
    """Files whose body stops mid-line: (path, landed_at, reason)."""
    return (with_copy_key(landing).where(~F.col("complete"))
            .select("path", "landed_at", F.lit("incomplete file").alias("reason"), "season"))


def complete_deliveries(landing: DataFrame) -> DataFrame:
    """One complete body per path and arrival time; of equal arrivals the longest."""
    files = with_copy_key(landing).where(F.col("complete"))
    return first_per_key(files, ["path", "landed_at"],
                         [F.length("body").desc(), F.xxhash64("body").desc()])


def newest_complete_files(landing: DataFrame) -> DataFrame:
    """Per path, the complete body with the latest arrival (ties: the longest)."""
    files = with_copy_key(landing).where(F.col("complete"))
    return first_per_key(files, ["path"], [F.col("landed_at").desc(), F.length("body").desc(),
                                           F.xxhash64("body").desc()])


def explode_lines(files: DataFrame, *kept: str) -> DataFrame:
    """One row per non-empty line after the header; seq is the 1-based line number.

    Fields split on commas with no quoting; absent or empty fields are null and
    all other text, U+00A0 included, is kept exactly.  ``kept`` names columns of the file to repeat.
    """
    lines = files.select("season", "team", "game_id", "landed_at", *kept,
                         F.posexplode(F.split(F.col("body"), LINE_BREAK, -1)).alias("pos", "line"))
    lines = lines.where((F.col("pos") > 0) & (F.col("line") != ""))
    fields = F.split(F.col("line"), ",", -1)
    return lines.select(
        "season", "team", "game_id", (F.col("pos") + 1).cast("int").alias("seq"),
        *[F.nullif(F.get(fields, i), F.lit("")).alias(name) for i, name in enumerate(LINE_FIELDS)],
        "landed_at", *kept,
    )


def land_raw_files(landing: DataFrame) -> DataFrame:
    """Typed raw lines of each path's newest complete file."""
    return explode_lines(newest_complete_files(landing))
