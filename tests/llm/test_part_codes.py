"""Vector codes against a plain search over all codebook entries.  All vectors are made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest

from playlog.llm import part_codes
from playlog.llm.part_codes import compress_vectors, nearest_entries, part_trie

SCHEMA = "vec_id long, embedding array<double>, label string, code string, cells string"


def expected(rows, parts, entries, rounds):
    """``(id, label, code, error, label_error)``, every part compared with every entry."""
    sound = [(i, np.floor(256 * np.clip(v, -4096, 4096)).astype(int), label) for i, v, label in rows
             if v and all(x is not None and math.isfinite(x) for x in v)]
    sound.sort(key=lambda row: (row[0], row[1].tolist()))
    vectors = np.array([v for _, v, _ in sound])
    codes, errors = [], 0
    for part in np.array_split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            if turn < rounds:
                book = np.array([part[nearest == e].sum(axis=0) // (nearest == e).sum() if (nearest == e).any() else book[e] for e in range(len(book))])
        codes.append(nearest)
        errors = errors + distances.min(axis=1)
    by_label = Counter()
    for (_, _, label), error in zip(sound, errors):
        by_label[label] += int(error)
    return sorted(((i, label, bytes(c), int(e), by_label[label]) for (i, _, label), c, e in zip(sound, np.stack(codes, axis=1).tolist(), errors)), key=str)


@pytest.mark.parametrize("width", [8, 10])
def test_equals_a_plain_search(spark, width):
    rng = np.random.default_rng(4)
    rows = [(int(i), rng.normal(0, 0.05, width).round(2).tolist(), "ab"[i % 2] if i % 5 else None) for i in rng.permutation(400)]
    rows += rows[:30] + [(500 + i, [0.1] * width, "a") for i in range(200)]
    rows += [(-1, None, "a"), (-2, [None] * width, "a"), (-3, [math.nan] * width, "b"), (-4, [math.inf] * width, None), (-5, [], "a"),
             (900, [1e300] * width, "c"), (901, [0.0] * width, "c"), (902, [-0.0] * width, "c")]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    found = compress_vectors(table, parts=4, entries=16).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == expected(rows, 4, 16, 2)
    assert len({r.codebooks for r in found}) == 1


def test_walk_of_large_tries_and_ties(monkeypatch):
    rng = np.random.default_rng(1)
    leaves, copies, place = part_trie(rng.integers(-4, 4, (3000, 3)))
    assert copies.sum() == 3000 and (np.diff(leaves @ [64, 8, 1]) > 0).all() and len(place) == 3000
    entries = rng.integers(-4, 4, (20, 3))
    distances = ((leaves[:, None] - entries[None]) ** 2).sum(axis=2)
    for size in (1, 7, 5000):
        monkeypatch.setattr(part_codes, "SMALL_SUBTREE", size)
        nearest, distance = nearest_entries(leaves, entries)
        assert np.array_equal(nearest, distances.argmin(axis=1)) and np.array_equal(distance, distances.min(axis=1))


def test_lengths_are_coded_apart_and_empty_table(spark):
    rows = [(i, [float(i % 7)] * (3 + i % 2), "a", "", "") for i in range(40)]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 40 and {(len(r.code), r.error) for r in found} == {(3, 0), (4, 0)} and len({r.codebooks for r in found}) == 2
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
