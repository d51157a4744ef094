"""Spelling variants against a comparison of all pairs of words.  All words are made up for the tests."""

import random
from itertools import combinations

import pytest

from playlog.llm.spelling import Acceptor, letter_runs, spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts, least_letters=5, least_count=3):
    """``word -> (form, root, n, n_near, form_n)``, every word compared with every other."""
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(others, key=lambda o: (-words[o], o)) for w, others in near.items() if others}
    forms = {w: o for w, o in best.items() if words[o] >= 2 * words[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefgh"])
def test_equals_a_comparison_of_all_pairs(spark, letters):
    rng = random.Random(letters)
    words = {"".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(700)}
    counts = {word: int(2 ** rng.uniform(0, 12)) for word in words}
    rows = [(word, part) for word, n in counts.items() for part in (n - n // 3, n // 3)] + [(None, 5), ("", 9)]
    found = spelling_variants(spark.createDataFrame(rows, "run string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(counts) and len(found) == len(expected(counts))


def test_long_chain_of_forms_and_ties(spark):
    counts = {"a" * k: 2 ** k for k in range(5, 40)} | {"xbbbbb": 8, "bbbbbx": 8, "bbbbb": 4, "z" * 3000: 9, "z" * 2999: 3}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "run string, n long")).collect()
    by_word = {r.word: tuple(r)[1:] for r in found}
    assert by_word == expected(counts)
    assert by_word["aaaaa"][:2] == ("a" * 6, "a" * 39) and by_word["bbbbb"][0] == "bbbbbx"


def test_acceptor_is_minimal():
    """Two words that end alike share the states of their ending."""
    acceptor = Acceptor(["", "nation", "station"])
    assert len(acceptor.accepts) == 1 + len("station")
    words = ["", "a", "aa", "ab", "abb", "b", "ba"]
    found = sorted(tuple(sorted(pair)) for pair in Acceptor(words).near_pairs())
    assert found == [pair for pair in combinations(words, 2) if one_edit_apart(*pair)]


def test_letter_runs_and_empty_tables(spark):
    texts = [(1, "Café CAFÉ cafÉ İx don't×÷ 漢字 x1x"), (2, None), (3, "")]
    runs = letter_runs(spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, run string"))
    assert {(r.id, r.run): r.n for r in runs.collect()} == {
        (1, "café"): 1, (1, "cafÉ"): 2, (1, "x"): 3, (1, "don"): 1, (1, "t×÷"): 1}
    assert spelling_variants(spark.createDataFrame([], "run string, n long")).collect() == []
