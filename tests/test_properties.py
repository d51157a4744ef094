"""Properties of the reports on the sample tables: input layout does not matter, one final row per copy."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from oracle_compare import differences, rows_of_spark
from playlog import jobs
from playlog.plans import clean as C
from playlog.plans import reports as R
from playlog.sources import store as ST
from playlog.sources import tables as TB

FOLDERS = ["sf0.01", "odd"]


def _reports(spark, path, raw_lines, landing_files):
    clean = C.kept_plays(C.annotate_plays(ST.current_lines(raw_lines, landing_files), TB.franchises(spark, path)))
    return {"margin_series": R.margin_series(clean),
            "quarter_margins": R.quarter_margins(clean),
            "score_timeline": R.score_timeline(clean, TB.franchises(spark, path))}


@pytest.mark.parametrize("folder", FOLDERS)
def test_results_do_not_depend_on_input_layout(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    raw, landing = TB.raw_lines(spark, path), TB.landing_files(spark, path)
    shuffled_raw = raw.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(13))
    shuffled_landing = landing.repartition(3, F.rand(17))
    plain = _reports(spark, path, raw, landing)
    shuffled = _reports(spark, path, shuffled_raw, shuffled_landing)
    for name, frame in plain.items():
        columns = frame.columns
        assert not differences(rows_of_spark(shuffled[name], columns), rows_of_spark(frame, columns)), name


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_copy_has_one_final_row_and_it_is_the_last(spark, data_dir, folder):
    timeline = jobs.score_timeline(spark, f"{data_dir}/{folder}")
    per_copy = timeline.groupBy("season", "team", "id").agg(
        F.count(F.when(F.col("event") == "F", 1)).alias("finals"),
        F.max("pos").alias("last_pos"),
        F.max(F.when(F.col("event") == "F", F.col("pos"))).alias("final_pos"),
        F.count(F.lit(1)).alias("rows"))
    rows = per_copy.collect()
    assert rows
    for r in rows:
        assert r["finals"] == 1
        assert r["final_pos"] == r["last_pos"] == r["rows"]



def test_repeated_copy_collapses_before_the_shuffle(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    raw, landing = TB.raw_lines(spark, path), TB.landing_files(spark, path)
    one = raw.select("season", "team", "game_id").orderBy("season", "team", "game_id").limit(1)
    hot = (raw.join(one, ["season", "team", "game_id"], "left_semi")
           .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("_copy"))
    repeated = raw.unionByName(hot)
    plain = _reports(spark, path, raw, landing)
    heavy = _reports(spark, path, repeated, landing)
    for name, frame in plain.items():
        columns = frame.columns
        assert not differences(rows_of_spark(heavy[name], columns), rows_of_spark(frame, columns)), name
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        heavy["margin_series"].explain()
    assert "partial_collect_set" in shown.getvalue()
