"""The nearest-copy search agrees with comparing every pair, including ties and shared vectors."""

import math
import random

import pytest

from playlog import jobs
from playlog.plans import reports as R
from playlog.plans.similarity import nearest_games

SCHEMA = "season string, team string, id string, OpponentName string, Q1 double, Q2 double, Q3 double, Q4 double"


def brute_force(rows):
    out = {}
    full = [r for r in rows if all(v is not None for v in r[4:])]
    for r in full:
        best = None
        for o in full:
            if o[:3] == r[:3]:
                continue
            d = math.dist(r[4:], o[4:])
            cand = (d, o[:3])
            if best is None or cand < best:
                best = cand
        if best is not None:
            out[r[:3]] = (best[1], round(best[0], 9))
    return out


def _got(df):
    return {(r.season, r.team, r.id): ((r.near_season, r.near_team, r.near_id), round(r.distance, 9))
            for r in df.collect()}


def test_made_up_margins(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        spread = 60 if i % 10 == 0 else 6
        q = [float(rng.randint(-spread, spread)) for _ in range(4)]
        rows.append(("2024", f"T{i % 7}", f"g{i:04d}", "x", *q))
    rows += [("2024", "DUP", f"d{i}", "x", 1.0, 1.0, 1.0, 1.0) for i in range(5)]
    rows += [("2024", "FAR", "far", "x", 500.0, -500.0, 500.0, -500.0),
             ("2024", "NUL", "nul", "x", 1.0, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _got(nearest_games(df)) == brute_force(rows)


def test_single_copy_has_no_neighbour(spark):
    df = spark.createDataFrame([("2024", "A", "g1", "x", 1.0, 2.0, 3.0, 4.0)], SCHEMA)
    assert nearest_games(df).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables(spark, data_dir, folder):
    qm = R.quarter_margins(jobs.cleaned(spark, f"{data_dir}/{folder}"))
    rows = [tuple(r) for r in qm.collect()]
    assert _got(nearest_games(qm)) == brute_force(rows)
