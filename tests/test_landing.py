"""Landed CSV files: bodies written from raw lines read back as the same lines."""

import datetime as dt

from playlog.sources import landing as L
from playlog.sources import store as ST

NB = "\u00a0"
LANDING_SCHEMA = "path string, landed_at timestamp_ntz, body string"
LINES = [
    ["1st Q"],
    ["Time", "Away Town", "", "Score", "", "Home City", ""],
    ["12:00.0", "Jump ball: P. Ölma vs. Q. Ring", ""],
    ["11:40.0", "A. One makes 2-pt layup", "+2", "2-0", NB, NB, ""],
    ["11:20.0", NB, NB, "2-2", "+2", "B. Two makes 2-pt dunk", "Tie"],
    ["0:00.0", "End of 1st quarter", ""],
]


def body_of(lines):
    return "\r\n".join(["A,B,C,D,E,F,Event", *[",".join(x) for x in lines]]) + "\r\n"


def lines_of(deliveries):
    return [tuple(row) for row in deliveries.select(ST.DELIVERY_COLUMNS).orderBy("seq").collect()]


def test_round_trip(spark):
    t = dt.datetime(2024, 1, 2, 3, 4)
    files = spark.createDataFrame([("landing/2024/HOM/202401010HOM.csv", t, body_of(LINES))], LANDING_SCHEMA)
    rows = L.land_raw_files(files).orderBy("seq").collect()
    assert [r.seq for r in rows] == [2, 3, 4, 5, 6, 7]
    assert (rows[0].season, rows[0].team, rows[0].game_id) == ("2024", "HOM", "202401010HOM")
    assert rows[0].a == "1st Q" and rows[0].b is None
    assert rows[3].e == NB and rows[3].event is None
    assert rows[4].event == "Tie"
    assert rows[1].c is None and rows[1].f == "Home City"


def test_incomplete_files_are_set_aside_and_latest_complete_wins(spark):
    t = dt.datetime(2024, 1, 2)
    path = "landing/2024/HOM/202401010HOM.csv"
    full = body_of(LINES)
    changed = body_of(LINES[:3] + [["11:40.0", "A. One makes 3-pt shot", "+3", "3-0", NB, NB, ""]] + LINES[4:])
    files = spark.createDataFrame([
        (path, t, full),
        (path, t + dt.timedelta(days=30), changed),
        (path, t + dt.timedelta(days=30), changed[:-40]),
        (path, t + dt.timedelta(days=60), full[:50]),
    ], LANDING_SCHEMA)
    rows = L.land_raw_files(files).orderBy("seq").collect()
    assert {r.landed_at for r in rows} == {t + dt.timedelta(days=30)}
    assert rows[3].b == "A. One makes 3-pt shot"
    rejects = L.incomplete_files(files).collect()
    assert len(rejects) == 2 and {r.reason for r in rejects} == {"incomplete file"}


def test_merge_keeps_whole_newest_delivery(spark):
    t = dt.datetime(2024, 1, 2)
    raw = spark.createDataFrame(
        [("2024", "HOM", "202401010HOM", s, "x", None, None, f"{s}-0", None, None, None, t) for s in range(2, 6)]
        + [("2024", "HOM", "202401010HOM", 2, "x", None, None, "2-0", None, None, None, t)],
        "season string, team string, game_id string, seq int, a string, b string, c string, d string, "
        "e string, f string, event string, landed_at timestamp_ntz")
    files = spark.createDataFrame(
        [("landing/2024/HOM/202401010HOM.csv", t + dt.timedelta(days=1), body_of(LINES))], LANDING_SCHEMA)
    merged = ST.merge_raw_store(raw, files).collect()
    assert len(merged) == len(LINES)
    assert {r.landed_at for r in merged} == {t + dt.timedelta(days=1)}
    only_raw = ST.merge_raw_store(raw, None).collect()
    assert sorted(r.seq for r in only_raw) == [2, 3, 4, 5]


def test_equal_arrivals_are_kept_alike_in_any_order_of_batches(spark, tmp_path):
    t = dt.datetime(2024, 1, 2)
    path = "landing/2024/HOM/202401010HOM.csv"
    short, long = (ST.landed_deliveries(spark.createDataFrame([(path, t, body_of(lines))], LANDING_SCHEMA)) for lines in (LINES[:4], LINES))
    stored = ST.stored_deliveries(short.withColumn("b", short.a))
    for name, batches in {"rising": (stored, short, long), "falling": (long, short, stored), "mixed": (short, long, stored, short)}.items():
        store = ST.RawStore(spark, str(tmp_path / name))
        for batch in batches:
            store.upsert(batch)
        assert lines_of(store.read()) == lines_of(long), name
