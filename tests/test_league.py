"""League log, possessions, careers and line history, worked out by hand.  All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from playlog.plans import careers as CR
from playlog.plans import history as H
from playlog.plans import league as L
from playlog.schemas import COPY_KEY, DELIVERED_LINE_SCHEMA, LINE_FIELDS, STORED_LINE_SCHEMA
from playlog.sources import store as ST

DAY = dt.datetime(2019, 12, 31)
LOG = ("season string, game_id string, seq int, period int, elapsed decimal(6,1), away_name string, home_name string, "
       "away_score int, home_score int, away_text string, home_text string")


def days(n):
    return DAY + dt.timedelta(n)


@pytest.fixture(scope="module")
def franchises(spark):
    return spark.createDataFrame([("Ayton", "Ayton Owls", "AAA", "Owls"), ("Beeville", "Beeville Bats", "BBB", "Bats")],
                                 "location string, long_name string, code string, short_name string")


def copy(team, game, day, shot="A makes 2-pt shot", away="Ayton", home="Beeville", score="2-0", clock="11:00.0", plays=True):
    """Lines of one game copy: a banner, the header and, unless ``plays`` is false, two plays."""
    lines = [("1st Q",), ("Time", away, None, "Score", None, home)]
    lines += [("12:00.0", "Jump ball"), (clock, shot, "+2", score, None, None)] if plays else []
    return [("2020", team, game, seq, *line, *[None] * (7 - len(line)), days(day)) for seq, line in enumerate(lines, 2)]


def test_the_newest_usable_copy_tells_the_game(spark, scratch, franchises):
    stored = (copy("BBB", "g1", 1, "old") + copy("AAA", "g1", 2, "newest stored") + copy("ZZZ", "g2", 1, "unknown team")
              + copy("BBB", "g3", 1, "tie of teams, second") + copy("AAA", "g3", 1, "tie of teams, first")
              + copy("AAA", "g4", 1, "good") + copy("BBB", "g4", 2, "bad score", score="2:0")
              + copy("AAA", "g5", 1, clock="1l:00.0") + copy("AAA", "g6", 1, plays=False)
              + copy("AAA", "g7", 1, "former name", away="Port Ayton") + copy("AAA", "g8", 1, "stranger", away="Nowhere", home="Elsewhere"))
    pages = copy("AAA", "g1", 2, "page of the same time") + copy("BBB", "g2", 3, "newer page") + copy("AAA", "g9", 1, "page only")
    found = L.store_league_log(spark, spark.createDataFrame(stored, DELIVERED_LINE_SCHEMA),
                               spark.createDataFrame(pages, DELIVERED_LINE_SCHEMA), franchises, scratch)
    assert found.columns == L.LEAGUE_COLUMNS
    rows = found.collect()
    last = {r.game_id: (r.away_text, r.away_team, r.home_team) for r in rows if r.seq == 5}
    assert last == {
        "g1": ("newest stored", "AAA", "BBB"), "g2": ("newer page", "AAA", "BBB"), "g3": ("tie of teams, first", "AAA", "BBB"),
        "g4": ("good", "AAA", "BBB"), "g7": ("former name", "AAA", "BBB"), "g8": ("stranger", None, None), "g9": ("page only", "AAA", "BBB")}
    assert len(rows) == 2 * len(last)
    one = next(r for r in rows if (r.game_id, r.seq) == ("g1", 5))
    assert (one.period, one.elapsed, one.away_name, one.home_name, one.away_score, one.home_score) == (1, Decimal(60), "Ayton", "Beeville", 2, 0)
    assert {r.game_id for r in spark.read.parquet(f"{scratch}/untold").collect()} == {"g5", "g6"}


def test_no_games_give_an_empty_log(spark, scratch, franchises):
    none = spark.createDataFrame([], DELIVERED_LINE_SCHEMA)
    assert L.store_league_log(spark, none, none, franchises, scratch).collect() == []


def test_possessions(spark):
    plays = [  # period, elapsed, score, away text, home text
        (1, 0, (0, 0), "Jump ball", None), (1, 10, (0, 0), "A misses 2-pt shot", None), (1, 12, (0, 0), "Offensive rebound by A", None),
        (1, 20, (2, 0), "A makes 2-pt shot", None), (1, 20, (2, 1), None, "B makes technical free throw"),
        (1, 30, (2, 4), None, "B makes 3-pt shot"), (1, 40, (2, 4), "Turnover by A", "Turnover by B"), (1, 45, (2, 4), None, "Personal foul by B"),
        (2, 730, (3, 4), "A makes free throw 1 of 2", None), (2, 735, (2, 4), "A misses free throw 2 of 2", None), (5, 2900, (2, 6), None, "B makes 2-pt shot")]
    rows = [("2020", "g", seq, period, Decimal(at), "Ayton", "Beeville", *score, away, home) for seq, (period, at, score, away, home) in enumerate(plays, 4)]
    found = L.possessions(spark.createDataFrame(rows, LOG)).orderBy("possession_no").collect()
    assert [tuple(r)[2:] for r in found] == [
        (1, 1, "Ayton", 0, 20, 3, 2), (2, 1, "Beeville", 20, 30, 1, 3), (3, 1, "Ayton", 30, 40, 1, 0),
        (4, 2, "Ayton", 720, 735, 2, 1), (5, 5, "Beeville", 2880, 2900, 1, 2)]


def test_careers(spark):
    texts = [("2020", "g1", "A. Ann makes 2-pt shot", " B. Bob makes 3-pt shot (assist by C. Cat makes)"), ("2020", "g1", "A. Ann makes free throw 1 of 1", None),
             ("2021", "g2", "Ann makes technical free throw", "A. Ann misses 2-pt shot"), ("2021", "g2", "B. Bob makes 2-pt shot", "A. Ann makes a scene"),
             ("2022", "g3", "B. Bob makes 2-pt shot", "Nobody makes 3-pt shot")]
    log = spark.createDataFrame(texts, "season string, game_id string, away_text string, home_text string")
    directory = spark.createDataFrame(
        [("ann01", "A. Ann", "2019", "2019"), ("ann01", "Ann", "2021", "2021"), ("bob01", "B. Bob", "2019", "2021"), ("bob02", "B. Bob", "2021", "2021")],
        "player_id string, name string, first_season string, last_season string")
    identified = CR.identify_scorers(CR.scorer_points(log), directory)
    assert {tuple(r) for r in CR.career_scoring(identified).collect()} == {("ann01", 2, 2, 4), ("bob01", 1, 1, 3)}
    assert {tuple(r) for r in CR.unmatched_scorers(identified).collect()} == {("2021", "B. Bob", 2), ("2022", "B. Bob", 2), ("2022", "Nobody", 3)}


def test_history_gives_the_lines_of_any_moment(spark):
    def delivery(day, *texts, rank=1, game="g"):
        return [("2020", "AAA", game, seq, text, *[None] * 6, days(day), [rank]) for seq, text in enumerate(texts, 2) if text != "-"]

    rows = (delivery(1, "same", "x", None, "gone", "back") + delivery(2, "same", "X", None, "-", "-") + delivery(2, "beaten", "beaten", rank=0)
            + delivery(4, "same", "x", " ", "-", "back") + delivery(3, "other", game="h"))
    deliveries = spark.createDataFrame(rows, STORED_LINE_SCHEMA)
    history = H.line_versions(deliveries).select(*H.HISTORY_COLUMNS)
    found = {(r.seq, r.a, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.where("game_id = 'g'").collect()}
    assert found == {(2, "same", 1, None), (3, "x", 1, 2), (3, "X", 2, 4), (3, "x", 4, None), (4, None, 1, 4), (4, " ", 4, None),
                     (5, "gone", 1, 2), (6, "back", 1, 2), (6, "back", 4, None)}
    for day in range(5):
        stood = ST.newest_delivery(deliveries.where(deliveries.landed_at <= days(day))).select(*COPY_KEY, "seq", *LINE_FIELDS)
        assert sorted(map(str, H.lines_at(history, days(day)).collect())) == sorted(map(str, stood.collect()))
