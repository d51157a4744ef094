"""Quality rules, near-duplicates, repeated passages and mixing against plain Python versions.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from playlog.llm import repeated_text
from playlog.llm.components import connected_components
from playlog.llm.mixing import document_size, mix_sources
from playlog.llm.quality_rules import judge_documents
from playlog.llm.repeated_text import remove_repeats
from playlog.llm.run_length_index import RunLengthIndex
from playlog.llm.simhash import fingerprint, near_fingerprints, simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, component_id string"


def documents(spark, texts, sources=None):
    """Documents with columns named like some of the operators' own."""
    rows = [(i, text, (sources or {}).get(i, "a"), "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    passage, other = sentence(rng, 40), sentence(rng, 60)
    texts = [None, "", " \n\t", "one", "Ünï códe — 漢字 \x1c x", passage, passage, passage + " End.", "Start. " + passage,
             other + "\n" + passage, other + "\n" + other, "a" * 400, "ab" * 300, sentence(rng, 3000), passage[:99], passage[:100]]
    texts += [other.replace(" ", " x ", k) for k in range(3)]
    texts += [sentence(rng, 8) + " " + passage[10:150] + " " + sentence(rng, 8) for _ in range(12)]
    return texts


def test_quality_counts(spark, odd_texts):
    found = {r.doc_id: r for r in judge_documents(documents(spark, odd_texts)).collect()}
    assert len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        words, windows = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k:k + 5])].append(k)
        covered = {j for starts in windows.values() if len(starts) > 1 for k in starts for j in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_removes_lines_before_judging(spark):
    prose = "The old harbour town wakes early, and its fishermen mend their nets by lamp light."
    menu = "Home | News | Sport | Weather | Contact us | About | Help | Jobs | Map | Index"
    noise = "of%%% athe*** erntwh.%%% tatwh&&& ndreea$$$ an%%% as%%% of%%% the&&& stesth$$$ is.%%%"
    texts = [prose, prose + "\n" + menu + "\nAll rights reserved.", menu + "\n" + menu.upper(), noise]
    rows = judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False, False]
    assert rows[1].cleaned == prose
    assert judge_documents(documents(spark, texts).where("false")).count() == 0


def plain_fingerprint(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + size]) for k in range(len(words) - size + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_simhash_groups(spark, odd_texts):
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(odd_texts)}
    assert all(fingerprint(t, 3) % (1 << 64) == prints[i] for i, t in enumerate(odd_texts))
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, links)
    docs = documents(spark, odd_texts)
    assert {r.id: r.component_id for r in simhash_groups(docs).collect()} == expected
    assert simhash_groups(docs.where("false")).count() == 0


def test_near_fingerprints_finds_every_pair_once(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in list(prints):
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 4, 5)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    pairs = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert len(pairs) == len(expected) and {(r.a, r.b) for r in pairs} == expected


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 540)] + [(7, 7), (None, 3), (900, 800), (800, 900)]
    groups = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert groups == {**{k: 100 for k in range(100, 161)}, **{k: 500 for k in range(500, 540)}, 800: 800, 900: 800}


def plain_removal(texts, least):
    seen, result = set(), []
    for text in texts:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - least + 1):
            if data[k:k + least] in seen:
                gone.update(range(k, k + least))
            seen.add(data[k:k + least])
        runs = sum(k - 1 not in gone for k in gone)
        result.append((len(data), len(gone), runs, bytes(b for k, b in enumerate(data) if k not in gone)))
    return result


@pytest.mark.parametrize("most_forms", [4096, 3])
def test_repeats_are_removed_exactly(spark, odd_texts, monkeypatch, most_forms):
    """The same result whether an anchor's forms fit one shard or are compared string by string."""
    monkeypatch.setattr(repeated_text, "MOST_FORMS", most_forms)
    rows = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(spark, odd_texts)).collect()}
    assert [rows[i] for i in range(len(odd_texts))] == plain_removal(odd_texts, 100)


def test_repeated_rows_do_not_erase_each_other(spark, odd_texts):
    passage, other = odd_texts[9], odd_texts[13]
    rows = [(1, passage), (1, passage), (2, other[:300]), (2, passage + " More."), (3, other[:300]), (3, other[:300])]
    docs = spark.createDataFrame([(i, t, f"note {i}") for i, t in rows], "doc_id long, text string, kept string")
    found = sorted((r.id, r.n_removed, r.kept.decode(), r.row.kept) for r in remove_repeats(docs, along=["kept"]).collect())
    assert found[:2] == [(1, 0, passage, "note 1")] * 2
    assert [(r[1], r[2]) for r in found[2:4]] == [(0, other[:300]), (len(passage), " More.")]
    assert [r[1] for r in found[4:]] == [300, 300]


def test_repeats_of_no_documents(spark, odd_texts):
    assert remove_repeats(documents(spark, odd_texts).where("false")).count() == 0


def test_run_length_index_reports_later_occurrences():
    rng = random.Random(3)
    strings = [bytes(rng.choices(b"ab\0", k=rng.randint(1, 60))) for _ in range(80)] + [b"", b"ab" * 30]
    seen, expected = set(), []
    for number, string in enumerate(strings):
        for k in range(len(string) - 7):
            if string[k:k + 8] in seen:
                expected.append((number, k))
            seen.add(string[k:k + 8])
    assert list(zip(*(v.tolist() for v in RunLengthIndex(strings, 8).repeats()))) == expected


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randint(1, 30)) for _ in range(600)] + [None, ""]
    sources = {i: rng.choice(["a", "b", "c", "d", None, "a", "a"]) for i in range(len(texts))}
    docs = documents(spark, texts, sources)
    sizes = docs.selectExpr("doc_id as id", "source").join(docs.select(docs.doc_id.alias("id"), document_size(docs.text).alias("size")), "id")
    rows = mix_sources(sizes, [3, 1, 2], 1.5).collect()
    assert len(rows) == len(texts) and rows != [] and all(0 <= r.takes <= 2 for r in rows)
    assert all(r.size == len(WORD.findall(texts[r.id] or "")) for r in rows)
    total, taken, target = Counter(), Counter(), {}
    for r in rows:
        total[r.source] += r.size
        taken[r.source] += r.size * r.takes
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    assert all(target[s] <= 2 * total[s] + 1e-6 and abs(taken[s] - target[s]) <= 60 for s in total)
    again = mix_sources(sizes.repartition(5), [3, 1, 2], 1.5).collect()
    assert sorted((r.id, r.takes) for r in again) == sorted((r.id, r.takes) for r in rows)
    assert mix_sources(sizes.where("false"), [3, 1, 2], 1.5).count() == 0


def test_quality_of_a_very_long_text(spark):
    """Percentages of 31 million characters exceed 32 bits."""
    text = F.concat(F.lit("one two three four five six seven eight nine ten "), F.repeat(F.lit("a"), F.lit(31_000_000)), F.lit("."))
    judged = judge_documents(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert [r.kept for r in judged.select("kept").collect()] == [True]
