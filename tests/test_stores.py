"""Stored results: the whole flow by hand, exports and refreshes that run again, and pages parsed once.  All games are made up."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from playlog.plans import clean as C
from playlog.plans import models as M
from playlog.plans import pipeline as PL
from playlog.plans import reports as R
from playlog.schemas import DELIVERED_LINE_SCHEMA, LINE_FIELDS, RAW_LINE_SCHEMA
from playlog.sources import html_tables
from playlog.sources import pages as P
from playlog.sources import store as ST
from playlog.sources.sinks import cluster_for_write
from playlog.streaming.refresh import StoreRefresher, file_stream
from test_worked_game import LINES

DAY = dt.datetime(2024, 1, 2)
PAGES = "page_id long, season string, team string, url string, fetched_at timestamp_ntz, status int, html string"
SERIES = "0,-1,2,2,-1,-2,0,3,2"


@pytest.fixture(scope="module")
def franchises(spark):
    return spark.createDataFrame([("Alpha", "Alpha Aces", "ALP", "Aces"), ("Beta", "Beta Bees", "BET", "Bees")],
                                 "location string, long_name string, code string, short_name string")


def fields(line):
    values = line.split(",")
    return [(values[i] or None) if i < len(values) else None for i in range(len(LINE_FIELDS))]


def delivery(team, game, landed_at=DAY, change=("", "")):
    return [("2024", team, game, seq, *fields(line.replace(*change) if change[0] else line), landed_at) for seq, line in LINES]


def lines_of(spark, *deliveries):
    return spark.createDataFrame([row for rows in deliveries for row in rows], DELIVERED_LINE_SCHEMA)


def page(number, game, log=LINES, day=DAY):
    rows = "".join("<tr>" + "".join(f"<td>{cell or ''}</td>" for cell in fields(line)[:6]) + "</tr>" for _, line in log)
    return (number, "2024", "BET", f"https://hoops-archive.example/boxscores/pbp/{game}.html", day, 200, f'<p>x</p><table id="pbp">{rows}</table>')


def part_files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/part-*", recursive=True)}


def csv_rows(folder):
    return sorted(line for path in part_files(folder) for line in open(path, encoding="utf-8").read().splitlines()[1:])


def test_whole_flow_by_hand(spark, franchises, scratch):
    stored = lines_of(spark, delivery("BET", "202401010BET"), delivery("ZZZ", "202401010BET"), delivery("BET", "202401040BET", change=("6:00.0", "6:0O.0")))
    body = "".join(line + "\r\n" for line in ["A,B,C,D,E,F,Event", *(line for _, line in LINES)])
    landing = spark.createDataFrame([("landing/2024/ALP/202401010BET.csv", DAY, body), ("landing/2024/ALP/202401020BET.csv", DAY, body[:-9])],
                                    "path string, landed_at timestamp_ntz, body string")
    pages = spark.createDataFrame([page(1, "202401030BET"), (2, "2024", "BET", "x/202401050BET.html", DAY, 503, None)], PAGES)
    found = PL.season_reports(spark, pages, stored, landing, franchises, scratch)
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("BET", "202401010BET", "Alpha", SERIES), ("BET", "202401030BET", "Alpha", SERIES), ("ALP", "202401010BET", "Beta", "0,1,-2,-2,1,2,0,-3,-2")}

    reports = f"{scratch}/reports"
    assert csv_rows(f"{reports}/margin_series/season=2024/team=ALP") == ['202401010BET,Beta,"0,1,-2,-2,1,2,0,-3,-2"']
    assert csv_rows(f"{reports}/quarter_margins") == ["202401010BET,Alpha,2.0,-1.0,-2.0,", "202401010BET,Beta,-2.0,1.0,2.0,", "202401030BET,Alpha,2.0,-1.0,-2.0,"]
    sizes = {name: len(csv_rows(f"{reports}/{name}")) for name in PL.REPORTS}
    assert sizes == {"plays_report": 60, "score_timeline": 33, "quarter_checkpoints": 15, "quarter_margins": 3, "midquarter_checkpoints": 27, "margin_series": 3}
    [ending] = [row for row in csv_rows(f"{reports}/score_timeline/season=2024/team=ALP") if ",F," in row]
    assert ending == "202401010BET,11,F,7,10,-3,3180.0,BET"

    reasons = {(r.team, r.game_id, r.reason) for r in PL.read_clean_rejects(spark, scratch).collect()}
    assert reasons == {("ZZZ", "202401010BET", "unknown team"), ("BET", "202401040BET", "malformed value")}
    assert [tuple(r)[0] for r in spark.read.parquet(f"{scratch}/rejects/page").collect()] == [2]
    assert spark.read.parquet(f"{scratch}/rejects/file").count() == 1


def test_exports_that_run_again(spark, franchises, scratch):
    """A second export leaves the same rows, and a team-season that lost its games has none."""
    clean = C.clean_plays(lines_of(spark, delivery("BET", "g1"), delivery("ALP", "g1")), franchises)
    pairs = spark.createDataFrame([("2024", "BET"), ("2024", "ALP"), ("2024", "ZZZ")], "season string, team string")
    first = {tuple(r) for r in PL.export_reports(spark, clean, franchises, scratch, pairs).collect()}
    rows = {name: csv_rows(f"{scratch}/{name}") for name in PL.REPORTS}
    assert len(first) == 12 and all(rows.values())
    assert {tuple(r) for r in PL.export_reports(spark, clean, franchises, scratch, pairs).collect()} == first
    assert {name: csv_rows(f"{scratch}/{name}") for name in PL.REPORTS} == rows
    left = PL.export_reports(spark, clean.where("team = 'BET'"), franchises, scratch, pairs).collect()
    assert {tuple(r) for r in left} == {r for r in first if r[2] == "BET"}
    assert all(csv_rows(f"{scratch}/{name}/season=2024/team=ALP") == [] and csv_rows(f"{scratch}/{name}/season=2024/team=BET") for name in PL.REPORTS)


def test_refresh_rebuilds_only_what_is_new(spark, franchises, scratch):
    refresher = StoreRefresher(spark, scratch, franchises, standings=True)
    refresher.seed(lines_of(spark, delivery("BET", "g1"), delivery("ALP", "g1")))
    written = part_files(scratch)
    refresher.seed(lines_of(spark, delivery("ALP", "g1"), delivery("BET", "g1"), delivery("BET", "g1")))
    refresher.refresh(ST.stored_deliveries(lines_of(spark, delivery("BET", "g1", DAY - dt.timedelta(1), ("7-10", "7-11")))))
    assert part_files(scratch) == written

    refresher.seed(lines_of(spark, delivery("BET", "g1"), delivery("ALP", "g1"), delivery("BET", "g1", DAY + dt.timedelta(1), ("7-10", "7-12"))))
    now = part_files(scratch)
    assert {p: t for p, t in now.items() if "team=ALP" in p} == {p: t for p, t in written.items() if "team=ALP" in p}
    assert {(r.team, r.points_for, r.points_against) for r in refresher.read_standings().collect()} == {("BET", 12, 7), ("ALP", 7, 10)}

    # Every line of the newest copy is malformed now: its plays, reports and standings go.
    refresher.seed(lines_of(spark, delivery("BET", "g1", DAY + dt.timedelta(2), ("6:00.0", "6:0O.0"))))
    assert [r.team for r in refresher.read_standings().collect()] == ["ALP"]
    assert {r.team for r in PL.read_clean(spark, scratch).select("team").distinct().collect()} == {"ALP"}
    assert csv_rows(f"{scratch}/reports/plays_report/season=2024/team=BET") == []


def test_a_stopped_refresh_is_done_again(spark, franchises, scratch, monkeypatch):
    lines = lines_of(spark, delivery("BET", "g1"))
    refresher = StoreRefresher(spark, scratch, franchises)
    monkeypatch.setattr(PL, "write_reports", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresher.seed(lines)
    monkeypatch.undo()
    refresher.seed(lines)
    assert len(csv_rows(f"{scratch}/reports/plays_report")) == 20


def test_pages_are_parsed_once(spark, scratch):
    parsed = P.ParsedPages(spark, f"{scratch}/pages")
    pages = [page(1, "g1"), page(2, "g2"), page(2, "g3")]

    def rows(*found):
        frame = spark.createDataFrame(list(found), PAGES)
        got = sorted(map(tuple, parsed.rows(frame).collect()), key=str)
        assert got == sorted(map(tuple, P.extract_page_rows(frame).collect()), key=str)
        return part_files(parsed.path)

    first = rows(*pages)
    assert rows(*pages) == first
    assert rows(pages[0]) == first
    later = rows(*pages[:2], page(3, "g4"), page(1, "g1", LINES[:5]))
    assert first.items() < later.items()
    added = spark.read.parquet(*(later.keys() - first.keys()))
    assert {(r.page_id, r.n) for r in added.groupBy("page_id").count().withColumnRenamed("count", "n").collect()} == {(1, 5), (3, len(LINES))}


@pytest.mark.parametrize("html", [
    None, "", "<p>busy</p>", '<table id="pbp"></table>', '<table id="pbp"><caption>x</caption></table>', '<table id="pbp"><tr></tr></table>',
    '<table id="pbp"><tr><td>unclosed', '<table id="pbp">' + " " * 5000 + "<tr><td>late</td></tr></table>", '<table id="box"><tr><td>1</td></tr></table>', page(1, "g")[-1]])
def test_state_of_a_page_without_reading_all_rows(html):
    assert html_tables.table_state(html) == html_tables.play_rows(html)[0]


def test_fewer_game_shapes_than_families(spark, franchises):
    clean = C.clean_plays(lines_of(spark, delivery("BET", "g1"), delivery("BET", "g2"), delivery("ALP", "g1")), franchises)
    found = {(r.team, r.game_id): r.family for r in M.game_shape_clusters(clean).collect()}
    assert len(found) == 3 and found["BET", "g1"] == found["BET", "g2"] != found["ALP", "g1"]


def test_repeated_banners_count_as_removed_lines(spark):
    rows = [("2024", "BET", "g1", seq, text, *[None] * 6) for seq, text in enumerate(["1st Q", "Time", "1st Q", "Time", "9:00.0"], 2)]
    [found] = C.removed_duplicates(spark.createDataFrame(rows, RAW_LINE_SCHEMA)).collect()
    assert (found.removed, found.play_lines) == (2, 1)


def test_a_small_table_of_many_team_seasons_is_written_by_several_tasks(spark):
    # made-up standings: one row, and so one file, per team-season
    rows = spark.createDataFrame([(str(1950 + i), "AAA", i) for i in range(60)], "season string, team string, wins int")
    spread = cluster_for_write(rows, game_col="team")
    assert spread.rdd.getNumPartitions() > 1
    assert sorted(r.wins for r in spread.collect()) == list(range(60))


def test_plays_are_flagged_by_more_tasks_than_their_size_asks_for(spark):
    # made-up plays: one per copy
    rows = [("2024", "AAA", f"game{i}", 2, "12:00.0", None, "0-0", None, None, "Away", "Home", True, 1, 0, 0, 0, Decimal(0)) for i in range(60)]
    flagged = R.flag_plays(spark.createDataFrame(rows, PL.CLEAN_SCHEMA))
    assert flagged.rdd.getNumPartitions() > 1
    assert flagged.where("_is_start and _is_last and pos = 1").count() == 60


def test_repeated_lines_are_written_once_without_another_shuffle(spark):
    lines = lines_of(spark, delivery("BET", "g1"), delivery("BET", "g1"))
    spread = cluster_for_write(lines, order=["seq"], once=["seq"])
    assert spread._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r.seq for r in spread.collect()] == [seq for seq, _ in LINES]


def test_reports_of_a_whole_flow_use_the_plays_that_cleaning_staged(spark, franchises, scratch, monkeypatch):
    monkeypatch.setattr(PL, "read_clean", lambda *args: 1 / 0)
    landing = spark.createDataFrame([], "path string, landed_at timestamp_ntz, body string")
    lines = lines_of(spark, delivery("BET", "202401010BET"), delivery("BET", "202401010BET"))
    found = PL.season_reports(spark, spark.createDataFrame([page(1, "202401030BET")], PAGES), lines, landing, franchises, scratch)
    assert {tuple(r)[1:] for r in found.collect()} == {("BET", "202401010BET", "Alpha", SERIES), ("BET", "202401030BET", "Alpha", SERIES)}
    assert spark.read.parquet(f"{scratch}/raw").count() == 2 * len(LINES)


def test_resumed_reports_use_the_plays_that_cleaning_staged(spark, franchises, scratch, monkeypatch):
    monkeypatch.setattr(PL, "read_clean", lambda *args: 1 / 0)
    scheduled = spark.createDataFrame([("2024", "BET", "g1"), ("2024", "BET", "g2")], "season string, team string, game_id string")
    found = PL.resume_team_seasons(spark, scheduled, lines_of(spark, delivery("BET", "g1")), spark.createDataFrame([page(1, "g2")], PAGES), franchises, scratch)
    assert {(r.game_id, r.source, r.plays) for r in found.collect()} == {("g1", "store", 20), ("g2", "page", 20)}
