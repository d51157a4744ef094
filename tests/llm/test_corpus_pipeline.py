"""Stages of the corpus pipeline, each on its own and in a row.  All texts are made up for the tests."""

import random

import numpy as np
import pytest

import corpus_pipeline
from playlog.llm.byte_bpe import load_token_bytes, rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA)


def texts_of(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = docs.collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    return sorted((r.doc_id, r.text) for r in rows)


@pytest.fixture(scope="module")
def prose():
    """Sentences of random words: no two share a passage."""
    rng = random.Random(8)

    def sentence():
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(12)) + "."

    return [" ".join(sentence() for _ in range(4)) for _ in range(12)]


def test_failing_lines_and_documents_go(spark, prose):
    rows = [(1, prose[0] + "\nHome | News | Sport | Login\n" + prose[1], "a"), (2, prose[2], "a"), (3, "Too short.", "a"), (4, None, "a"), (5, "", None),
            (6, (prose[3][:60] + "\n") * 9, "b"), (2, prose[2], "a")]
    kept = texts_of(corpus_pipeline.clean_lines(spark, documents(spark, rows), ""))
    assert kept == [(1, prose[0] + "\n" + prose[1]), (2, prose[2]), (2, prose[2])]


def test_one_of_each_near_duplicate_group_stays(spark, prose):
    rows = [(5, prose[0], "a"), (3, prose[0], "b"), (9, prose[0].upper(), "a"), (4, prose[1], "a"), (7, None, "a"), (6, "", "a")]
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").orderBy("doc_id").collect()] == [3, 4, 6]


def test_cut_passages_leave_replacement_characters_of_the_source(spark):
    """The second passage ends within a character, whose first byte is equal in both."""
    passage = " ".join(f"word{i}" for i in range(40))
    texts = [f"first {passage}é", f"a � sign {passage}è end", "plain � text"]
    rows = texts_of(corpus_pipeline.cut_repeated_passages(spark, documents(spark, [(i, t, "web") for i, t in enumerate(texts)]), ""))
    assert rows == [(0, texts[0]), (1, "a � sign end"), (2, texts[2])]


def test_repeated_rows_keep_their_text_when_passages_are_cut(spark, prose):
    rows = [(1, prose[0], "a"), (1, prose[0], "a"), (1, prose[1], "b"), (2, "Also: " + prose[0], "a")]
    assert texts_of(corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "")) == sorted(
        [(1, prose[0]), (1, prose[0]), (1, prose[1]), (2, "Also: ")])


def test_mix_repeats_documents_of_wanted_sources(spark, prose):
    """One source of weight 3 beside a large one of weight 1: the first is read twice, which is the limit."""
    rows = [(i, text, "a" if i < 2 else "b") for i, text in enumerate(prose)] + [(50, "", "b")]
    mixed = texts_of(corpus_pipeline.mix_by_source(spark, documents(spark, rows), ""))
    assert [row for row in mixed if row[0] < 2] == [(0, prose[0])] * 2 + [(1, prose[1])] * 2
    assert abs(len(mixed) - 1.5 * len(prose)) <= 1 and 50 not in dict(mixed)


def test_all_stages_in_a_row(spark, prose, scratch):
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(prose)]
    rows += [(20, prose[0], "a"), (21, None, "a"), (22, "short", None), (23, f"New start of a text. {prose[5]} {prose[6]}", "c")]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    bytes_of = load_token_bytes(rank_file())
    found = {}
    for row in corpus_pipeline.run(spark, scratch).collect():
        found.setdefault(row.doc_id, []).append("".join(bytes_of.decode(np.array(row.ids))))
    assert set(found) <= {*range(12), 23} and len(found) >= 10
    assert all(text == prose[i] for i, texts in found.items() if i < 12 for text in texts)
    assert all(prose[5] not in text for text in found.get(23, []))


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, name, function):
    assert function(spark, documents(spark, []), "").count() == 0
