"""Streaming ingestion ends where a batch run over the same inputs ends, whatever the batches."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle_compare import rows_of_spark
from playlog import jobs
from playlog.plans import games as G
from playlog.plans import pipeline as PL
from playlog.plans import reports as R
from playlog.sources import store as ST
from playlog.sources import tables as TB
from playlog.streaming import refresh as SR


def _split_into_files(spark, table, folder, parts):
    """Write ``table`` as ``parts`` Parquet files in arrival order (one folder per part)."""
    ranked = table.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "path")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_incremental_equals_batch_and_replay_changes_nothing(spark, data_dir, folder, scratch):
    path = f"{data_dir}/{folder}"
    landing = TB.landing_files(spark, path)
    _split_into_files(spark, landing, f"{scratch}/landing", 3)
    refresher = SR.StoreRefresher(spark, f"{scratch}/store", TB.franchises(spark, path), standings=True)
    refresher.seed(TB.raw_lines(spark, path))
    stream = SR.file_stream(spark, f"{scratch}/landing/*", landing.schema)
    SR.run_stream(stream, refresher.landing_batch, f"{scratch}/checkpoint")
    clean = PL.read_clean(spark, f"{scratch}/store")
    got = R.margin_series(clean)
    want = jobs.margin_series(spark, path)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)
    standings = refresher.read_standings()
    batch = G.season_standings(G.final_scores(jobs.cleaned(spark, path)))
    assert rows_of_spark(standings, batch.columns) == rows_of_spark(batch, batch.columns)

    # a restart finds nothing new; replaying the last batch by hand changes nothing
    SR.run_stream(SR.file_stream(spark, f"{scratch}/landing/*", landing.schema),
                  refresher.landing_batch, f"{scratch}/checkpoint")
    refresher.landing_batch(spark.read.parquet(f"{scratch}/landing/part=003"), 2)
    again = R.margin_series(PL.read_clean(spark, f"{scratch}/store"))
    assert rows_of_spark(again, want.columns) == rows_of_spark(want, want.columns)


def test_seed_completes_a_stopped_run_and_takes_in_added_lines(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    lines, franchises = TB.raw_lines(spark, path), TB.franchises(spark, path)
    first = lines.select("season", "team").distinct().orderBy("season", "team").limit(1)
    whole = SR.StoreRefresher(spark, f"{scratch}/whole", franchises, reports=False)
    whole.seed(lines)
    stopped = SR.StoreRefresher(spark, f"{scratch}/stopped", franchises, reports=False)
    stopped.raw.upsert(ST.stored_deliveries(lines.join(first, ["season", "team"], "left_semi")))
    stopped.seed(lines)
    want, got = (PL.read_clean(spark, f"{scratch}/{name}") for name in ("whole", "stopped"))
    assert want.count() > 0
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_page_stream_equals_batch_ingest(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    streamed = jobs.stream_page_ingest(spark, path)
    batch = jobs.ingest_game_pages(spark, path)
    assert rows_of_spark(streamed, batch.columns) == rows_of_spark(batch, batch.columns)


def test_a_backlog_of_files_is_taken_in_by_one_batch(spark, scratch):
    # three made-up files that arrived before the stream started
    for i in range(3):
        spark.createDataFrame([(f"landing/2024/AAA/{i}.csv", "x\r\n")], "path string, body string").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/landing_files.parquet")
    batches = []
    SR.run_stream(jobs._table_stream(spark, scratch, "landing_files"),
                  lambda batch, batch_id: batches.append(sorted(r.path for r in batch.collect())), f"{scratch}/checkpoint")
    assert batches == [[f"landing/2024/AAA/{i}.csv" for i in range(3)]]
