"""Free throws, rest days, play audits and schedule addresses on rows worked out by hand.  All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from playlog.plans import games as G
from playlog.plans import pipeline as PL
from playlog.sources import pages as P
from playlog.streaming import refresh as SR


def test_rest_days(spark):
    days = [(1, "W", 5), (2, "L", -3), (2, "W", 1), (4, "T", 0), (5, "W", 7), (None, "L", -9)]
    rows = [("2020", "AAA", f"g{i}", day and dt.date(2020, 1, day), result, margin) for i, (day, result, margin) in enumerate(days)]
    finals = spark.createDataFrame(rows, "season string, team string, game_id string, game_date date, result string, margin int")
    found = {r.rest_days: (r.games, r.wins, r.losses, r.ties, r.avg_margin) for r in G.rest_day_results(finals).collect()}
    assert found == {0: (3, 2, 1, 0, 5 / 3), 1: (1, 0, 0, 1, 0.0)}


def test_audit_names_every_contradiction(spark):
    plays = [(2, 0, 0, 0), (3, 10, 2, 0), (5, 8, 1, 4), (6, 8, 1, 4), (7, 20, 5, 4)]
    clean = spark.createDataFrame([("2020", "AAA", "g", *p) for p in plays],
                                  "season string, team string, game_id string, seq int, elapsed int, team_score int, opponent_score int")
    found = sorted((r.seq, r.problem, r.previous_seq) for r in G.audit_plays(clean).collect())
    assert found == [(5, "clock back", 3), (5, "score down", 3), (5, "score jump", 3), (7, "score jump", 6)]


def test_schedule_addresses(spark):
    site = "https://hoops-archive.example/teams"
    fetches = [("2020", f"{site}/AAA/2020_games.html", 1, 200, "<p>"), ("2020", f"{site}/AAA/2020_games.html", 2, 503, None),
               ("2021", f"{site}/BBB/2021_games.html", 3, 503, None)]
    pages = spark.createDataFrame(fetches, "season string, url string, fetched_at int, status int, html string")
    codes = spark.createDataFrame([("AAA",), ("BBB",)], "code string")
    found = {(r.season, r.team): (r.fetches, r.last_fetched_at, r.usable) for r in P.schedule_addresses(codes, pages).collect()}
    assert found == {("2020", "AAA"): (2, 2, True), ("2020", "BBB"): (0, None, False),
                     ("2021", "AAA"): (0, None, False), ("2021", "BBB"): (1, 3, False)}


GOOD = ["1st Q", "Time,Ayton,,Score,,Beeville", "12:00.0,Jump ball", "11:00.0,A makes 2-pt shot,+2,2-0,, ,", "0:00.0,End of 1st quarter"]


def test_overturned_deliveries_leave_the_stores(spark, scratch):
    """A later malformed delivery removes the plays of its game, and a later good one removes the reject."""
    bad = [line.replace("2-0", "2_0") for line in GOOD]
    franchises = spark.createDataFrame([("Ayton", "Ayton Owls", "AAA", "Owls"), ("Beeville", "Beeville Bats", "BBB", "Bats")],
                                       "location string, long_name string, code string, short_name string")
    for name, order in (("good-last", (bad, GOOD)), ("bad-last", (GOOD, bad))):
        refresher = SR.StoreRefresher(spark, f"{scratch}/{name}", franchises, standings=True)
        for day, lines in enumerate(order, 1):
            body = "\r\n".join(["A,B,C,D,E,F,Event", *lines, ""])
            batch = spark.createDataFrame([("landing/2020/AAA/202001010BBB.csv", dt.datetime(2020, 1, day), body)],
                                          "path string, landed_at timestamp_ntz, body string")
            refresher.landing_batch(batch, day)
        kept = order[1] is GOOD
        root = f"{scratch}/{name}"
        assert (PL.read_clean(spark, root).count() > 0) == kept
        assert (PL.read_clean_rejects(spark, root).count() == 0) == kept
        assert (refresher.read_standings().count() == 1) == kept
        series = spark.read.option("header", True).csv(f"{root}/reports/margin_series")
        assert (series.where(F.col("id").isNotNull()).count() == 1) == kept
