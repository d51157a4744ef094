"""A hand-written game with every tricky case: repeated plays, no-row quarters, overtime, buzzer scores."""

import pytest
from playlog.plans import clean as C
from playlog.plans import games as G
from playlog.plans import reports as R
from playlog.schemas import RAW_LINE_SCHEMA

NB = "\u00a0"

# An invented game: Alpha visits Beta, and Beta is the tracked team.  seq is the line
# number in the stored file; line 1 is the file header.
LINES = [
    (2, "1st Q"),
    (3, "Time,Alpha,,Score,,Beta,"),
    (4, "12:00.0,Jump ball: a vs. b,"),
    (5, f"10:30.0,{NB},{NB},0-2,+2,b scores,"),
    (6, f"6:00.0,a scores,+3,3-2,{NB},{NB},Lead change"),
    (7, f"5:40.0,{NB},{NB},3-3,+1,b scores,Tie"),
    (8, f"0:00.0,{NB},{NB},3-5,+2,b scores,Lead change"),
    (9, "0:00.0,End of 1st quarter,"),
    (10, "2nd Q,"),
    (11, "Time,Alpha,,Score,,Beta,"),
    (12, "12:00.0,Start of 2nd quarter,"),
    (13, f"7:10.0,a rebounds,{NB},3-5,{NB},{NB},"),
    (14, f"7:10.0,a rebounds,{NB},3-5,{NB},{NB},"),
    (15, f"5:05.0,a scores,+3,6-5,{NB},{NB},Lead change"),
    (16, "0:00.0,End of 2nd quarter,"),
    (17, "3rd Q,"),
    (18, "Time,Alpha,,Score,,Beta,"),
    (19, "12:00.0,Start of 3rd quarter,"),
    (20, f"2:00.0,a scores,+1,7-5,{NB},{NB},"),
    (21, "0:00.0,End of 3rd quarter,"),
    (22, "4th Q,"),
    (23, "Time,Alpha,,Score,,Beta,"),
    (24, "12:00.0,Start of 4th quarter,"),
    (25, f"5:30.0,{NB},{NB},7-7,+2,b scores,Tie"),
    (26, "0:00.0,End of 4th quarter,"),
    (27, "1st OT,"),
    (28, "Time,Alpha,,Score,,Beta,"),
    (29, "5:00.0,Start of 1st overtime,"),
    (30, f"0:00.0,{NB},{NB},7-9,+2,b scores,Lead change"),
    (31, f"0:00.0,{NB},{NB},7-10,+1,b scores,"),
    (32, "0:00.0,End of 1st overtime,"),
]


def _row(seq, line):
    fields = line.split(",")
    values = [(fields[i] if i < len(fields) and fields[i] != "" else None) for i in range(7)]
    return ("2024", "BET", "202401010BET", seq, *values)


@pytest.fixture(scope="module")
def worked(spark):
    raw = spark.createDataFrame([_row(s, line) for s, line in LINES], RAW_LINE_SCHEMA)
    teams = spark.createDataFrame(
        [("Alpha", "Alpha Aces", "ALP", "Aces"), ("Beta", "Beta Bees", "BET", "Bees")],
        "location string, long_name string, code string, short_name string")
    clean = C.clean_plays(raw, teams).cache()
    return clean, teams


def _seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_clean_plays_drops_banners_headers_and_repeats(worked):
    clean, _ = worked
    assert clean.count() == 20
    assert 14 not in _seqs(clean)
    row = clean.where("seq = 5").first()
    assert (row.is_home, row.team_score, row.opponent_score, row.margin) == (True, 2, 0, 2)
    assert float(clean.where("seq = 30").first().elapsed) == 3180.0


def test_period_starts_and_ends(worked):
    clean, _ = worked
    assert _seqs(R.period_starts(clean)) == [4, 12, 19, 24]
    assert _seqs(R.period_ends(clean)) == [8, 16, 21, 26, 30]


def test_game_end_misses_later_buzzer_points(worked):
    clean, _ = worked
    end = R.game_end(clean).first()
    assert (end.seq, end.margin) == (30, 2)
    assert G.final_scores(clean).first().margin == 3


def test_midperiod_sample_wraps_and_skips(worked):
    clean, _ = worked
    got = {r.period: r.seq for r in R.midperiod_sample(clean).collect()}
    assert got == {1: 6, 2: 13, 4: 26, 5: 32}


def test_quarter_margins_null_in_overtime(worked):
    clean, _ = worked
    row = R.quarter_margins(clean).first()
    assert (row.Q1, row.Q2, row.Q3, row.Q4) == (2.0, -1.0, -2.0, None)


def test_margin_series(worked):
    clean, _ = worked
    assert R.margin_series(clean).first().Diffs == "0,-1,2,2,-1,-2,0,3,2"


def test_score_timeline_marks_the_last_row_final(worked):
    clean, teams = worked
    timeline = R.score_timeline(clean, teams).orderBy("pos").collect()
    assert len(timeline) == 11
    assert [r.event for r in timeline][-2:] == ["LC", "F"]
    assert timeline[-1].pointDifference == 3
    assert timeline[-3].elapsedTime == timeline[-1].elapsedTime == 3180.0
    assert {r.opponent for r in timeline} == {"ALP"}


def test_fill_score_carries_over_markers(worked):
    clean, _ = worked
    scores = {r.seq: r.score for r in clean.select("seq", "score").collect()}
    assert scores[4] == "0-0"
    assert scores[9] == "3-5"
    assert scores[12] == "3-5"
    assert scores[29] == "7-7"


def test_copies_with_bad_values_are_set_aside(spark, worked):
    _, teams = worked
    bad = [_row(s, line.replace("6:00.0", "6:0O.0")) for s, line in LINES]
    unknown = [("2024", "ZZZ", "202401010BET", s, *(_row(s, line)[4:])) for s, line in LINES]
    raw = spark.createDataFrame(bad + unknown, RAW_LINE_SCHEMA)
    rejects = {(r.team, r.reason) for r in C.rejected_copies(C.annotate_plays(raw, teams)).collect()}
    assert rejects == {("BET", "malformed value"), ("ZZZ", "unknown team")}
    assert C.clean_plays(raw, teams).count() == 0


def test_other_side_gets_opposite_margins(spark, worked):
    clean, teams = worked
    away = [("2024", "ALP", "202401010BET", s, *(_row(s, line)[4:])) for s, line in LINES]
    raw = spark.createDataFrame(away, RAW_LINE_SCHEMA)
    other = R.quarter_margins(C.clean_plays(raw, teams)).first()
    assert (other.Q1, other.Q2, other.Q3) == (-2.0, 1.0, 2.0)
    assert other.OpponentName == "Beta"
