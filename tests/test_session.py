"""Session helpers: spreading Python work over idle cores and staging on the checkpoint folder."""

import contextlib
import io

from playlog.session import checkpoint_root, spread_for_python, stage


def test_few_splits_are_spread_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    one_split = spark.range(0, 1000, numPartitions=1)
    assert spread_for_python(one_split, "id").rdd.getNumPartitions() == cores


def test_many_splits_are_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 2)
    spread = spread_for_python(many, "id")
    assert spread.rdd.getNumPartitions() == cores * 2
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        spread.explain()
    assert "Exchange" not in shown.getvalue()


def test_stage_writes_under_the_checkpoint_folder_and_reads_back(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "n")
    staged = stage(df, "test")
    assert sorted(r.n for r in staged.collect()) == list(range(50))
    root = checkpoint_root(spark).removeprefix("file:")
    files = staged.inputFiles()
    assert files and all(root in f for f in files)
