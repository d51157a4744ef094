"""Removal of passages shared with earlier documents, against a plain search for every passage.

All texts are made up for the tests.
"""

import random
import re

import numpy as np

from playlog.llm import shared_passages
from playlog.llm.shared_passages import COVER, PERIOD, remove_shared_passages, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, least):
    """``(id, n_words, n_removed, kept)`` of rows ``(id, text)``, passage by passage."""
    split = [WORD.findall(text or "") for _, text in rows]
    first = {}
    for (doc, _), words in zip(rows, split):
        for k in range(len(words) - least + 1):
            if doc is not None:
                passage = tuple(words[k:k + least])
                first[passage] = min(doc, first.get(passage, doc))
    result = []
    for (doc, _), words in zip(rows, split):
        gone = {j for k in range(len(words) - least + 1) if doc is not None and first[tuple(words[k:k + least])] < doc for j in range(k, k + least)}
        result.append((doc, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(result, key=str)


def odd_rows():
    rng = random.Random(3)

    def words(n):
        return [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]

    passage, other = words(50), words(170)
    texts = [None, "", " \n\t\x0b", "one", " ".join(passage), "\n".join(passage), " ".join(passage[:49]), "é\x1c漢 " + "\t".join(passage) + "  end",
             " ".join(other), " ".join(other + other), " ".join(["same"] * 300), " ".join(["same"] * 80), " ".join(["a", "b"] * 90), " ".join(words(4000) + other)]
    for _ in range(40):
        start = rng.randrange(100)
        texts.append(" ".join(words(rng.randrange(40)) + other[start:start + rng.randrange(45, 70)] + words(rng.randrange(40)) + passage))
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    return [*rows, rows[8], (1000, "another text " + " ".join(other)), (None, " ".join(other)), (-5, " ".join(other[20:90]))]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, version string, kept string")


def test_any_two_places_reach_the_cover_together():
    covered = set(COVER.tolist())
    assert all(any((a + k) % PERIOD in covered and (b + k) % PERIOD in covered for k in range(PERIOD)) for a in range(PERIOD) for b in range(PERIOD))


def test_equals_a_search_for_every_passage(spark):
    rows = odd_rows()
    for least in (50, 31):
        found = remove_shared_passages(documents(spark, rows), least=least).collect()
        assert sorted(map(tuple, found), key=str) == expected(rows, least)


def test_a_passage_in_most_documents_stays_in_the_first(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"start{i} {passage} end{i}") for i in range(300)]
    found = {r.id: r for r in remove_shared_passages(documents(spark, rows)).collect()}
    assert found[0].n_removed == 0
    assert all((found[i].n_removed, found[i].kept) == (60, f"start{i} end{i}") for i in range(1, 300))


def test_long_texts_are_read_in_blocks(monkeypatch):
    data = " ".join(f"word{i}" for i in range(5000)).encode()
    whole = word_hashes(data)
    monkeypatch.setattr(shared_passages, "TEXT_AT_ONCE", 100)
    assert len(whole) == 5000 and np.array_equal(whole, word_hashes(data))


def test_empty_table(spark):
    assert remove_shared_passages(documents(spark, [])).collect() == []
