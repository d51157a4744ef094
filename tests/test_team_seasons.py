"""Four factors, names by season, linked players, page agreement and resumed schedules, worked out by hand.  All rows are made up."""

import datetime as dt

import pytest

from playlog.plans import deliveries as D
from playlog.plans import pipeline as PL
from playlog.schemas import RAW_LINE_SCHEMA
from playlog.sources import pages as P

SITE = "https://hoops-archive.example/boxscores/pbp"
PAGES = "page_id long, season string, team string, url string, fetched_at timestamp_ntz, status int, html string"
DAY = dt.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def franchises(spark):
    return spark.createDataFrame([("Ayton", "Ayton Owls", "AAA", "Owls"), ("Beeville", "Beeville Bats", "BBB", "Bats")],
                                 "location string, long_name string, code string, short_name string")


def test_names_by_season(spark, franchises):
    headers = [("AAA", "g1", "Ayton", "Beeville"), ("AAA", "g2", "Port Ayton", "Beeville"), ("AAA", "g3", "Beeville", "Port Ayton"),
               ("AAA", "g4", "Port Ayton", "Elsewhere"), ("AAA", "g5", "Beeville", None), ("AAA", "g6", " ", "Beeville"),
               ("ZZZ", "g1", "Ayton", "Beeville"), ("BBB", "g1", "Ayton", "Beeville"), ("AAA", "g7", "Port Ayton", "Beeville")]
    rows = []
    for team, game, away, home in headers:
        rows += [("2020", team, game, 2, "1st Q", *[None] * 6), ("2020", team, game, 3, "Time", away, None, "Score", None, home, None),
                 ("2020", team, game, 4, "12:00.0", "Jump ball", *[None] * 5)]
    found = {(r.team, r.name): (r.games, r.is_former) for r in D.season_team_names(spark.createDataFrame(rows, RAW_LINE_SCHEMA), franchises).collect()}
    assert found == {("AAA", "Ayton"): (1, False), ("AAA", "Port Ayton"): (3, True), ("BBB", "Beeville"): (1, False)}


def test_players_linked_in_the_newest_play_table(spark):
    def page(*links):
        cells = "".join(f'<tr><td><a href="{href}">{text}</a> makes 2-pt shot</td></tr>' for href, text in links)
        return f'<table id="box"><tr><td><a href="/players/x/box01.html">Box</a></td></tr></table><table id="pbp">{cells}</table>'

    one, two = f"{SITE}/202001010BBB.html", f"{SITE}/202101010BBB.html"
    old = page(("/players/z/old01.html", "Old"))
    both = page(("/players/a/ann01.html", "A. <b>Ann</b>&nbsp;"), ("/players/a/ann01.html", "A. Ann"), ("/teams/AAA.html", "Team"))
    later = page(("/players/a/ann01.html", "A. Ann"), ("/players/a/ann01.html", "A. Änn"), ("/players/b/blank.html", "&nbsp;"))
    rows = [(1, "2020", "AAA", one, DAY, 200, old), (2, "2020", "AAA", one, DAY + dt.timedelta(1), 200, both),
            (3, "2020", "AAA", one, DAY + dt.timedelta(2), 200, '<table id="pbp"></table>'), (4, "2020", "BBB", one, DAY, 200, both),
            (5, "2021", "AAA", two, DAY, 200, later), (6, "2021", "BBB", two, DAY, 503, None)]
    found = {(r.player_id, r.name): (r.games, r.first_season, r.last_season) for r in P.player_directory(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {("ann01", "A. Ann"): (2, "2020", "2021"), ("ann01", "A. Änn"): (1, "2021", "2021")}


def test_pages_agree_with_stored_logs(spark):
    def lines(team, game, *texts):
        return [("2020", team, game, seq, text, *[None] * 6) for seq, text in texts]

    pages = lines("AAA", "g1", (2, "x"), (3, None), (4, "z"), (5, "more")) + lines("AAA", "g2", (2, "x")) + lines("AAA", "g3", (2, "x"))
    stored = lines("AAA", "g1", (2, "x"), (3, None), (4, "z ")) + lines("BBB", "g1", (9, "x")) + lines("BBB", "g2", (2, "x"))
    found = {tuple(r)[1:4]: tuple(r)[4:] for r in D.page_store_agreement(
        spark.createDataFrame(pages, RAW_LINE_SCHEMA), spark.createDataFrame(stored, RAW_LINE_SCHEMA)).collect()}
    assert found == {("g1", "AAA", "AAA"): (2, 1, 1, 0), ("g1", "AAA", "BBB"): (0, 0, 4, 1), ("g2", "AAA", "BBB"): (1, 0, 0, 0)}


def test_resuming_takes_in_only_open_games(spark, scratch, franchises):
    log = [("1st Q",), ("Time", "Ayton", None, "Score", None, "Beeville"), ("12:00.0", "Jump ball"), ("11:00.0", "A makes 2-pt shot", "+2", "2-0", None, None)]

    def stored(*games):
        return spark.createDataFrame([("2020", team, game, seq, *line, *[None] * (7 - len(line)), DAY)
                                      for team, game in games for seq, line in enumerate(log, 2)],
                                     RAW_LINE_SCHEMA.simpleString()[7:-1].replace(",", ", ").replace(":", " ") + ", landed_at timestamp_ntz")

    def page(number, game, clock="11:00.0", status=200):
        rows = "".join("<tr>" + "".join(f"<td>{cell or ''}</td>" for cell in line) + "</tr>" for line in log)
        html = f'<table id="pbp">{rows}</table>'.replace("11:00.0", clock)
        return (number, "2020", "AAA", f"{SITE}/{game}.html", DAY + dt.timedelta(number), status, html if status == 200 else None)

    scheduled = spark.createDataFrame([("2020", "AAA", f"g{n}") for n in range(1, 6)] + [("2020", "BBB", "g1")], "season string, team string, game_id string")

    def resume(lines, pages, pairs=None):
        found = PL.resume_team_seasons(spark, scheduled, lines, spark.createDataFrame(pages, PAGES), franchises, scratch, pairs)
        return {(r.team, r.game_id): (r.source, r.plays) for r in found.collect()}

    def reported():
        rows = spark.read.option("header", True).csv(f"{scratch}/reports/quarter_checkpoints").where("id is not null")
        return {(r.team, r.id) for r in rows.select("team", "id").distinct().collect()}

    first = [page(1, "g1"), page(2, "g2"), page(3, "g3", clock="1l:00.0"), page(4, "g4", status=503)]
    expected = {("AAA", "g1"): ("store", 2), ("AAA", "g2"): ("page", 2), ("AAA", "g3"): ("page", 0), ("AAA", "g4"): ("missing", 0),
                ("AAA", "g5"): ("missing", 0), ("BBB", "g1"): ("store", 2)}
    assert resume(stored(("AAA", "g1"), ("BBB", "g1"), ("AAA", "g9")), first) == expected
    assert reported() == {("AAA", "g1"), ("AAA", "g2"), ("BBB", "g1")}
    reasons = spark.read.parquet(f"{scratch}/rejects/missing").where("game_id is not null")
    assert {(r.game_id, r.reason) for r in reasons.collect()} == {("g4", "no usable page"), ("g5", "never fetched")}
    # A stored game is not read from its page again, even if only newer, broken pages are there now.
    ours = spark.createDataFrame([("2020", "AAA")], "season string, team string")
    later = [page(5, "g2", clock="1l:00.0"), page(6, "g4")]
    found = resume(stored(("AAA", "g1")), later, ours)
    assert found == {key: value for key, value in expected.items() if key[0] == "AAA"} | {("AAA", "g4"): ("page", 2), ("AAA", "g3"): ("page", 0)}
    assert reported() == {("AAA", "g1"), ("AAA", "g2"), ("AAA", "g4"), ("BBB", "g1")}
