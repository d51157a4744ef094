"""URL rules, archives, chat formatting, tokens and vectors.  All inputs are made up for the tests."""

import hashlib
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm.byte_bpe import ByteBpe, decode_texts, encode_texts, load_ranks, rank_file
from playlog.llm.chat import CONTROL, conversation_digests, escape, format_records, parse_turns, unescape
from playlog.llm.split_text import SPLIT_PATTERN
from playlog.llm.token_files import read_tokens, write_sequences
from playlog.llm.url_rules import judge_urls
from playlog.llm.vector_groups import Quantiser, vector_groups
from playlog.llm.warc import read_archives, write_archives

TEXTS = [None, "", " ", "  \n\n\n x", "it's  a\tb \n c\n\nd ", "Zürich 漢字 🙂🙂 <|endoftext|> x\0y", "a" * 300, "hello world\n" * 400,
         "trailing space \n ", "\u00a0\u2003wide\u2003 space", "1234567 3.14 ,,,;;; --- 'll 'x"]


def test_url_rules_match_one_by_one(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/es/a/"), ("block", "org")]
    urls = [None, "", "no scheme", "http://", "https://EXAMPLE.com/en/1", "https://www.example.com/en/?q=/en/", "http://a.www.example.com/en/x#y",
            "http://notexample.com/en/", "http://example.com", "http://example.com/", "ftp://x.net/es/a/b", "http://net/es/", "http://x.net/fr/es/",
            "http://a.org?x://y.com/en/", "http://com/", "http://xcom/", "http://example.com./en/"] * 30
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "verdict string, rule string")).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = next((rest[:k] for k, c in enumerate(rest) if c in "/?#"), rest)
        path = rest[len(host):].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [(len(r), r, v) for v, r in rules
                   if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith(r[len(r.partition("/")[0]):])]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        assert found[i] == (host, path, rule, verdict), url
    assert judge_urls(pages.where("false"), spark.createDataFrame(rules, "verdict string, rule string")).count() == 0


def test_archives_round_trip(spark):
    html = [None, "", "", "<p>ü</p>\r\n\r\nWARC/1.1", "x" * 3_000_000, "same", "same", "same", "other"]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, id string")
    rows = {r.id: r for r in read_archives(write_archives(pages)).collect()}
    last = {(h or ""): i for i, h in enumerate(html)}
    for i, text in enumerate(html):
        original = last[text or ""]
        assert rows[i].payload_bytes == len((text or "").encode())
        assert rows[i].payload_digest == rows[original].payload_digest
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == original else ("revisit", original))
        assert i != original or bytes(rows[i].payload) == (text or "").encode()
    only_long = read_archives(write_archives(pages, least_revisit_bytes=5)).where("record_type = 'revisit'")
    assert only_long.count() == 0
    assert read_archives(write_archives(pages.where("false"))).count() == 0


def test_chat_layouts_give_the_same_turns(spark):
    layouts = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "q", "output": "a"}, {"instruction": "q", "input": "", "output": "a"},
        {"prompt": "q", "response": "a"}, {"completion": "a", "prompt": "q"},
        {"id": 7, "messages": [{"role": "user", "content": "q", "name": "Ann"}, {"role": "assistant", "content": "a"}], "meta": {"tags": ["x"]}},
        {"prompt": "q", "response": "a", "score": None},
    ]
    records = [json.dumps(r) for r in layouts] + [None, "not json", "[1]", "{}", '{"else": 1}']
    rows = format_records(spark.createDataFrame([(r, "clash") for r in records], "record string, formatted string")).collect()
    assert {r.formatted for r in rows[:8]} == {rows[0].formatted}
    assert parse_turns(rows[0].formatted) == [("user", "q"), ("assistant", "a")]
    assert [rows[0].formatted[s.start:s.end] for s in rows[0].loss_spans] == ["a"]
    assert all(r.formatted is None for r in rows[8:])


def test_chat_escapes_are_reversible(spark):
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choices([*CONTROL, "␛", "<", "[", "|", ">", "x"], k=8))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROL)


def test_conversations_are_streamed_in_order(spark):
    turns = [(c, t, role, text) for c in range(5) for t, role, text in [(1, "assistant", "</s>[INST] ok"), (0, "user", None), (1, "assistant", "z"), (2, None, "")]]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    rows = conversation_digests(format_records(frame, record)).collect()
    assert len(rows) == 5 and {(r.n_turns, r.loss_chars) for r in rows} == {(4, len("</s>[INST] okz"))}
    told = "user\n\n" "assistant\n</s>[INST] ok\n" "assistant\nz\n" "\n\n"
    assert {(r.turns_sha256, r.loss_sha256) for r in rows} == {tuple(hashlib.sha256(t.encode()).hexdigest() for t in (told, "</s>[INST] okz"))}


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_transducer_equals_the_library(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = load_ranks(rank_file())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.ranks, special_tokens={})
    rows = {r.id: r for r in decode_texts(encode_texts(texts, rank_file()), rank_file()).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert rows[i].decoded == (text or "")
    rng = random.Random(9)
    for _ in range(2000):
        word = "".join(rng.choices("etaonrishdlé漢'.,_ \n\t0", k=rng.randint(1, 25)))
        assert ranks.encode(word).tolist() == library.encode_ordinary(word)


def test_long_matches_are_emitted_on_the_way(monkeypatch):
    """Made-up runs of letters without a space, random, periodic and of one letter."""
    tiktoken = pytest.importorskip("tiktoken")
    monkeypatch.setattr("playlog.llm.byte_bpe.BYTES_AHEAD", 3)
    monkeypatch.setattr("playlog.llm.byte_bpe.MOST_PAIRS", 50)
    ranks = ByteBpe(load_ranks(rank_file()).ranks)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.ranks, special_tokens={})
    rng = random.Random(2)
    runs = ["".join(rng.choices("etaonrishdlé", k=rng.randint(100, 900))) for _ in range(60)]
    runs += [letters * 150 for letters in ("a", "ab", "the", "é", "tion", "xyz")] + ["-" * 700, "A" * 20_000]
    for run in runs:
        assert ranks.encode(run).tolist() == library.encode_ordinary(run)


def test_token_files_round_trip(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = {r.id: r for r in read_tokens(write_sequences(texts, path, 2, length=16)).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(rows[i].tokens, "<u4").tolist() == expected and rows[i].start == start
        start += len(expected)
    assert read_tokens(write_sequences(texts.where("false"), path, 2)).count() == 0


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 16))
    near = np.concatenate([base[:40] + rng.normal(scale=s, size=(40, 16)) for s in (0.05, 0.2, 0.3)])
    vectors = [v.tolist() for v in np.concatenate((base, near, base[:10], 3 * base[10:20]))]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] + [1.0] * 15]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n_links int")
    whole = np.array(vectors[:-7], np.float32).astype(float)
    unit = whole / np.linalg.norm(whole, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.where(near, group[None, :], len(unit)).min(axis=1)
    rows = {r.id: (r.n_links, r.component_id) for r in vector_groups(frame).collect()}
    assert len(rows) == len(vectors)
    assert [rows[i] for i in range(len(unit))] == [(int(n) - 1, int(g)) for n, g in zip(near.sum(1), group)]
    assert all(rows[i] == (0, i) for i in range(len(unit), len(vectors)))
    assert vector_groups(frame.where("false")).count() == 0


def test_links_between_dense_groups_are_found(spark):
    """Two dense groups with lists of their own: every step from one to the other points straight at the border."""
    rng = np.random.default_rng(8)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    centre, step = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    centres = (centre, 0.96 * centre + (1 - 0.96 ** 2) ** 0.5 * step)
    vectors = unit(np.concatenate([rng.normal(size=(900, 64)), *(c + rng.normal(scale=0.008, size=(300, 64)) for c in centres)]))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    near = vectors @ vectors.T >= 0.95
    assert near[900:1200, 1200:].sum() > 10_000
    rows = {r.id: r.n_links for r in vector_groups(frame).collect()}
    assert [rows[i] for i in range(len(vectors))] == (near.sum(1) - 1).tolist()


def test_vectors_of_every_length_are_searched(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0], [1.0, 0.1], [1.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = {r.id: (r.n_links, r.component_id) for r in vector_groups(frame).collect()}
    assert rows == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_probed_lists_hold_the_farthest_neighbours():
    """Neighbours at just the limit cosine, the hardest to find, lie in a probed list in 99 of 100 cases where a border lies between."""
    rng = np.random.default_rng(5)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    left = unit(rng.normal(size=(6000, 64)))
    step = rng.normal(size=left.shape)
    step = unit(step - (step * left).sum(1)[:, None] * left)
    right = 0.95 * left + (1 - 0.95 ** 2) ** 0.5 * step
    quantiser = Quantiser.fit(left, 80)
    (home, near), (other, _) = (quantiser.probes(rows, 0.1 ** 0.5) for rows in (left, right))
    apart = home != other
    assert apart.sum() > 1000
    assert near[np.arange(len(left)), other][apart].mean() >= 0.99
    assert near.mean() < 0.5
