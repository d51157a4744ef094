"""Removal of long byte strings that occur earlier in the corpus.

1. Every document is cut into overlapping *stretches* around content-defined anchors, so
   that each string of ``least`` bytes lies in exactly one stretch, and equal strings lie in
   stretches with equal anchors.
2. Stretches are grouped by anchor.  A stretch equal to an earlier one is a match along its
   whole length.  Anchors seen in one form only need nothing more.
3. The different forms of an anchor go to one shard, where a run-length compressed index
   (``run_length_index``) reports which of their strings occur earlier.  Anchors with too
   many forms for a shard are compared string by string instead, over all tasks.
4. The matched ranges are merged and cut from every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.run_length_index import RunLengthIndex
from playlog.session import stage

GRAM = 32
FORMS_PER_SHARD = 8192
MOST_FORMS = 4096
ROWS_AT_ONCE = 2000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)

#: A start holds the place in its lower half and, above it, a hash of the text: rows that share an id stay apart.
TEXT_BITS, PLACE = 32, (1 << 32) - 1

PIECE = "key long, form long, doc long, start long, length long"
NAMES = ["key", "form", "doc", "start", "length"]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position, built from halves."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = hashes[:-width] * (MULTIPLIER + np.uint64(2 * width)) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    hashes *= MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)


def stretches(data: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and length of every stretch of a text.

    The anchor of a string is its gram of smallest hash, the leftmost of equals; strings
    that follow each other with the same anchor form one stretch.
    """
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = _gram_hashes(np.frombuffer(data, np.uint8))
    smallest, width, grams = hashes & HIGH | np.arange(len(hashes), dtype=np.uint64), 1, least - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    starts = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    lengths = np.diff(np.append(starts, len(smallest))) - 1 + least
    return hashes[(smallest[starts] & LOW).astype(np.int64)].view(np.int64), starts, lengths


def _merge(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join ranges, sorted by document and start, that touch or overlap; none may hold another."""
    if not len(doc):
        return doc, start, length
    end = start + length
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1)
    return doc[new], start[new], end[last] - start[new]


def _settled(doc, start, length) -> pa.RecordBatch:
    """Matched ranges as rows; they have no form, and keys that spread them evenly."""
    doc, start, length = _merge(doc, start, length)
    keys = pa.array((doc * 1000003 + start).astype(np.int64))
    return pa.RecordBatch.from_arrays([keys, pa.nulls(len(doc), pa.int64()), *map(pa.array, (doc, start, length))], NAMES)


def _distinct(*columns: np.ndarray) -> np.ndarray:
    """Which of some sorted rows differ from the row before: a row of the input may occur twice and does not repeat itself."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[:len(columns[0])]


def _fold(key, form, doc, start, length) -> Iterator[pa.RecordBatch]:
    """Settle pieces that repeat within one batch, so a frequent one leaves every task few times."""
    order = np.lexsort((start, doc))
    order = order[np.argsort(form[order], kind="stable")]
    order = order[_distinct(*(v[order] for v in (key, form, doc, start)))]
    repeat = np.zeros(len(order), bool)
    repeat[order[1:]] = (form[order[1:]] == form[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
    again = np.flatnonzero(repeat)
    again = again[np.lexsort((start[again], doc[again]))]
    yield _settled(doc[again], start[again], length[again])
    first = order[~repeat[order]]
    yield pa.RecordBatch.from_arrays([pa.array(v[first]) for v in (key, form, doc, start, length)], NAMES)


def _cut(docs: DataFrame, least: int) -> DataFrame:
    """Stretches of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, found = whole.slice(at, ROWS_AT_ONCE), []
                for doc, version, text in zip(batch.column("doc").to_pylist(), batch.column("version").to_pylist(), batch.column("text")):
                    data = (text.as_py() or "").encode()
                    keys, starts, lengths = stretches(data, least)
                    forms = np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), (starts + lengths).tolist())], np.uint64)
                    found.append((keys, forms.view(np.int64), np.full(len(keys), doc, np.int64), starts + (version << TEXT_BITS), lengths))
                yield from _fold(*map(np.concatenate, zip(*found)))

    return docs.mapInArrow(run, PIECE)


def _compare(pieces: DataFrame) -> DataFrame:
    """Matched ranges (``form`` null), and the first piece of every form of an anchor that has several."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = ()
        held, of_several = [np.zeros(0, np.int64)] * 5, False
        for batch in batches:
            settled = batch.column("form").is_null()
            yield batch.filter(settled)
            rows = batch.filter(batch.column("form").is_valid())
            if not rows.num_rows:
                continue
            pieces = [column.to_numpy() for column in rows.columns]
            distinct = _distinct(*pieces[:4])
            distinct[0] = before != tuple(v[0] for v in pieces[:4])
            if not distinct.any():
                continue
            pieces = [v[distinct] for v in pieces]
            key, form, doc, start, length = pieces
            repeat = np.append(False, (key[1:] == key[:-1]) & (form[1:] == form[:-1]))
            repeat[0] = before[:2] == (key[0], form[0])
            before = tuple(v[-1] for v in pieces[:4])
            again = np.flatnonzero(repeat)
            again = again[np.lexsort((start[again], doc[again]))]
            yield _settled(doc[again], start[again], length[again])

            firsts = [np.concatenate((h, v[~repeat])) for h, v in zip(held, pieces)]
            if not len(firsts[0]):
                continue
            next_same = firsts[0][1:] == firsts[0][:-1]
            several = np.append(of_several, next_same)
            wanted = np.flatnonzero(several[:-1] | next_same)
            yield pa.RecordBatch.from_arrays([pa.array(v[wanted]) for v in firsts], NAMES)
            held, of_several = [v[-1:] for v in firsts], bool(several[-1])
        if of_several:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in held], NAMES)

    return pieces.repartition("key").sortWithinPartitions("key", "form", "doc", "start").mapInArrow(run, PIECE)


def version_of(start: str) -> Column:
    return F.shiftright(start, TEXT_BITS).cast("int").alias("version")


def _with_text(forms: DataFrame, docs: DataFrame, least: int) -> DataFrame:
    """The bytes of each form; forms of crowded anchors become one piece per string instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                plain, windows = [], []
                for doc, text, found in zip(*(batch.column(c) for c in ("doc", "text", "found"))):
                    data, doc = text.as_py().encode(), doc.as_py()
                    for f in found.as_py():
                        place = f["start"] & PLACE
                        if not f["crowded"]:
                            plain.append((f["key"], doc, f["start"], data[place:place + f["length"]]))
                            continue
                        for step in range(f["length"] - least + 1):
                            digest = xxhash.xxh128_intdigest(data[place + step:place + step + least])
                            windows.append((digest >> 64, digest & (1 << 64) - 1, doc, f["start"] + step))
                key, doc, start, data = zip(*plain) if plain else ((), (), (), ())
                arrays = [pa.array(v, pa.int64()) for v in (key, [None] * len(key), doc, start, list(map(len, data)))]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(data, pa.binary())], [*NAMES, "data"])
                if windows:
                    high, low, doc, start = zip(*windows)
                    columns = np.array(high, np.uint64).view(np.int64), np.array(low, np.uint64).view(np.int64), np.array(doc), np.array(start)
                    for part in _fold(*columns, np.full(len(doc), least)):
                        yield pa.RecordBatch.from_arrays([*part.columns, pa.nulls(part.num_rows, pa.binary())], [*NAMES, "data"])

    crowded = forms.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > MOST_FORMS).select("key", F.lit(True).alias("crowded"))
    marked = forms.join(crowded, "key", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    by_doc = marked.groupBy("doc", version_of("start")).agg(F.collect_list(F.struct("key", "start", "length", "crowded")).alias("found"))
    return docs.join(by_doc, ["doc", "version"]).select("doc", "text", "found").mapInArrow(run, PIECE + ", data binary")


def _indexed(forms: DataFrame, least: int) -> DataFrame:
    """Matched ranges among the forms of shards, found by a run-length compressed index each."""
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc", "ascending"), ("start", "ascending")])
        shard = shard.filter(pa.array(_distinct(*(shard.column(c).to_numpy() for c in ("doc", "start")))))
        doc, start = (shard.column(c).to_numpy() for c in ("doc", "start"))
        strings, offsets = RunLengthIndex(shard.column("data").to_pylist(), least).repeats()
        doc, start = doc[strings], start[strings] + offsets
        return pa.table(_merge(doc, start, np.full(len(doc), least)), names=["doc", "start", "length"])

    shards = forms.count() // FORMS_PER_SHARD + 1
    placed = forms.select(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), "doc", "start", "data")
    return placed.groupBy("shard").applyInArrow(run, "doc long, start long, length long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least: int = 100,
                   whole_characters: bool = False, along: Sequence[str] = ()) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every document, and ``row`` with its columns named in ``along``.

    A byte of a text in UTF-8 is removed if a string of ``least`` bytes that covers it also
    starts earlier: in a document with a smaller id, or further left in the same one.
    Matches never cross documents and are judged on the texts as given.  ``kept`` holds the
    remaining bytes; ``n_spans`` counts the removed runs.  Null and empty texts have no
    bytes.  Equal rows lose the same bytes, none to each other; of rows that share an id but not
    the text, that with the smaller hash comes first.  An empty table gives an empty result.  ``least`` must exceed the anchor length.  With ``whole_characters``, what a
    removed run leaves of a character that it cuts in half goes too.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.shiftrightunsigned(F.hash(text), 1).alias("version"), F.col(text).alias("text"),
                       F.struct(F.lit(0).alias("_"), *along).alias("row"))
    compared = stage(_compare(_cut(rows, least)), "stretches")
    forms = stage(_with_text(compared.where("form is not null"), rows, least), "forms")
    ranges = ["doc", "start", "length"]
    matched = (
        compared.where("form is null").select(ranges)
        .unionByName(_indexed(forms.where("data is not null"), least))
        .unionByName(_compare(forms.where("data is null").drop("data")).where("form is null").select(ranges))
    )
    by_doc = matched.groupBy("doc", version_of("start")).agg(
        F.collect_list(F.struct(F.col("start").bitwiseAND(PLACE).alias("start"), "length")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                results = []
                for text, found in zip(batch.column("text"), batch.column("ranges")):
                    data, kept, end, spans = (text.as_py() or "").encode(), [], 0, 0
                    for start, stop in sorted((r["start"], r["start"] + r["length"]) for r in found.as_py() or ()):
                        if start > end or not spans:
                            kept.append(data[end:start])
                            spans += 1
                        end = max(end, stop)
                    kept.append(data[end:])
                    if whole_characters and spans:
                        kept = [piece.decode(errors="ignore").encode() for piece in kept]
                    kept = b"".join(kept)
                    results.append((len(data), len(data) - len(kept), spans, kept))
                counts = zip(*results) if results else ((), (), (), ())
                arrays = [pa.array(v, kind) for v, kind in zip(counts, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc"), *arrays, batch.column("row")],
                                                 ["id", "n_bytes", "n_removed", "n_spans", "kept", "row"])

    cut = rows.join(by_doc, ["doc", "version"], "left").select("doc", "text", "ranges", "row").mapInArrow(
        run, f"id long, n_bytes long, n_removed long, n_spans long, kept binary, row {rows.schema['row'].dataType.simpleString()}")
    return cut.withColumn("row", F.col("row").dropFields("_")) if along else cut.drop("row")
