"""Approximate aggregates, ratings and models, checked against exact or brute-force answers."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog import jobs
from playlog.plans import approx as A
from playlog.plans import games as G
from playlog.plans import models as M
from playlog.plans import ratings as RT
from playlog.sources import tables as TB

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return jobs.cleaned(spark, f"{data_dir}/{FOLDER}").cache()


def test_margin_quantiles_rank_bounds(clean):
    finals = G.final_scores(clean)
    margins = defaultdict(list)
    for r in finals.collect():
        margins[(r.season, r.team)].append(r.margin)
    for r in A.approx_margin_quantiles(finals).collect():
        values = sorted(margins[(r.season, r.team)])
        n = len(values)
        assert r.games == n
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= max(1, 0.01 * n) for rank in ranks)


def test_massey_matches_least_squares(spark, data_dir, clean):
    pairs = G.game_pairs(G.final_scores(clean), TB.franchises(spark, f"{data_dir}/{FOLDER}"))
    rows = pairs.collect()
    got = {(r.season, r.team): r.rating for r in RT.massey_ratings(pairs).collect()}
    for season in {r.season for r in rows}:
        games = [r for r in rows if r.season == season]
        teams = sorted({r.team_a for r in games} | {r.team_b for r in games})
        idx = {t: i for i, t in enumerate(teams)}
        X = np.zeros((len(games), len(teams)))
        y = np.array([r.margin_a for r in games], dtype=float)
        for g, r in enumerate(games):
            X[g, idx[r.team_a]] = 1
            X[g, idx[r.team_b]] = -1
        want = np.linalg.lstsq(X, y, rcond=None)[0]
        for t in teams:
            assert got[(season, t)] == pytest.approx(want[idx[t]], abs=1e-6)


def test_win_probability_model_beats_chance_on_held_out_games(clean):
    finals = G.final_scores(clean)
    scored = M.win_probability_model(clean, finals)
    late = (scored.where(F.col("held_out") & (F.col("elapsed") >= 2160))
            .join(finals.select("season", "team", "game_id", "result"), ["season", "team", "game_id"])
            .where(F.col("result").isin("W", "L")))
    rows = late.select("win_probability", "result").collect()
    assert rows
    correct = sum((r.win_probability > 0.5) == (r.result == "W") for r in rows)
    assert correct / len(rows) > 0.7
    assert scored.count() == clean.count()


def test_forecast_beats_a_constant_on_held_out_games(spark, data_dir):
    clean = jobs.cleaned(spark, f"{data_dir}/sf0.1")
    out = M.final_margin_forecast(clean, G.final_scores(clean)).collect()
    assert len(out) == G.final_scores(clean).count()
    train = np.array([r.final_margin for r in out if not r.held_out], dtype=float)
    held = [r for r in out if r.held_out]
    assert len(held) >= 10
    pred = np.array([r.forecast_margin for r in held])
    actual = np.array([r.final_margin for r in held], dtype=float)
    assert np.mean(np.abs(pred - actual)) < np.mean(np.abs(train.mean() - actual))


def test_shape_clusters_cover_every_regulation_copy(clean):
    clusters = M.game_shape_clusters(clean, families=3)
    assert clusters.count() == M.margin_shapes(clean).count()
    assert {r.family for r in clusters.collect()} <= {0, 1, 2}


def test_forecast_reads_one_stored_row_per_copy_instead_of_its_plays(spark):
    # made-up plays: three per copy, the second one at half time
    plays = spark.createDataFrame(
        [("2024", "AAA", f"2024010{i}0AAA", seq, 1, elapsed, "Home", "Away", True, seq * i, seq, seq * i - seq)
         for i in range(1, 9) for seq, elapsed in ((2, 100), (3, 1440), (4, 2880))],
        "season string, team string, game_id string, seq int, period int, elapsed int, home_name string, away_name string, "
        "is_home boolean, team_score int, opponent_score int, margin int")
    forecast = M.final_margin_forecast(plays, G.final_scores(plays))
    assert {(r.half_margin, r.final_margin) for r in forecast.collect()} == {(3 * i - 3, 4 * i - 4) for i in range(1, 9)}
    plan = forecast._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan
