"""Exported CSV reports read back as the reports themselves, each copy whole and in order."""

import csv
import glob
import os

import pytest

from oracle_compare import differences, rows_of_spark
from playlog import jobs
from playlog.plans import pipeline as PL
from playlog.sources import tables as TB


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_round_trip(spark, data_dir, folder, scratch):
    path = f"{data_dir}/{folder}"
    franchises = TB.franchises(spark, path)
    clean = jobs.cleaned(spark, path)
    out = f"{scratch}/reports"
    counts = {(r["report"], r["season"], r["team"]): r["row_count"]
              for r in PL.export_reports(spark, clean, franchises, out).collect()}

    for name, frame in PL.report_frames(clean, franchises).items():
        back = spark.read.option("header", True).schema(PL.csv_schema(frame)).csv(f"{out}/{name}")
        columns = frame.columns
        assert not differences(rows_of_spark(back, columns), rows_of_spark(frame, columns)), name

        expected = {(r["season"], r["team"]): r["n"]
                    for r in frame.groupBy("season", "team").count().withColumnRenamed("count", "n").collect()}
        assert {k[1:]: v for k, v in counts.items() if k[0] == name} == expected

        if "pos" not in columns:
            continue
        files = glob.glob(f"{out}/{name}/season=*/team=*/*.csv")
        assert files
        for file in files:
            with open(file, newline="", encoding="utf-8") as handle:
                rows = list(csv.DictReader(handle))
            seen, last = set(), None
            for row in rows:
                key = row["id"]
                if key != last:
                    assert key not in seen, f"{name}: copy {key} split within {os.path.basename(file)}"
                    seen.add(key)
                    previous = 0
                    last = key
                assert int(row["pos"]) > previous
                previous = int(row["pos"])


def test_busy_team_seasons_get_more_files_and_copies_stay_whole(spark, scratch):
    from pyspark.sql import functions as F

    from playlog.sources.sinks import file_counts, write_partitioned

    # made-up rows: one busy team-season with 9 games, one quiet one with a single game
    rows = [("2020", "AAA", f"g{g}", s) for g in range(9) for s in range(1, 6)]
    rows += [("2020", "BBB", "h0", s) for s in range(1, 6)]
    df = spark.createDataFrame(rows, "season string, team string, game_id string, seq int")
    files = file_counts(df, games_per_file=2)
    assert {(r["team"], r["files"]) for r in files.collect()} == {("AAA", 5), ("BBB", 1)}

    out = f"{scratch}/layout"
    # tiny partitions would otherwise be merged into one task at run time
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_partitioned(df, out, order=["seq"], files=files)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    back = spark.read.parquet(out).withColumn("file", F.input_file_name())
    per_team = {r["team"]: r["n"] for r in back.groupBy("team").agg(F.countDistinct("file").alias("n")).collect()}
    assert 1 < per_team["AAA"] <= 5
    assert per_team["BBB"] == 1
    assert back.groupBy("team", "game_id").agg(F.countDistinct("file").alias("n")).where("n > 1").count() == 0
    assert back.count() == len(rows)
