"""Readers for the input tables, each a Parquet dataset in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def franchises(spark: SparkSession, folder: str) -> DataFrame:
    """The franchise dimension: location, long_name, code, short_name."""
    return read_table(spark, folder, "franchises").select("location", "long_name", "code", "short_name")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def season_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files of whole seasons, in the form of ``landing_files``."""
    return read_table(spark, folder, "season_files")


def game_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_pages")


def schedule_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schedule_pages")
