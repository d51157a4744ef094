"""Removal of long word sequences that an earlier document holds too.

A difference cover is a set of remainders for which any two positions of two texts, moved
on together by less than one period, both reach a remainder of the set.  So if only the
short windows that start at covered positions are hashed, two documents that share ``least``
words still share one of those windows, at the same place of the shared passage.  It is
their *anchor*, and the match is extended from it:

1. Anchors seen in one document only are dropped.
2. With each anchor goes a hash of all words that a passage around it can reach.  If an
   earlier document agrees on these, every passage around the anchor is a repeat.
3. Where documents share an anchor but not all words around it, as at the ends of a copied
   passage, the passages around the anchor are compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import stage

#: Every remainder from 1 to 30 is the difference of exactly two of these six, modulo 31.
PERIOD, COVER = 31, np.array([1, 5, 11, 24, 25, 27])
REACH = PERIOD - 1

TEXT_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 512
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BORDER = np.zeros(REACH, np.uint64)
_white_space = re.compile(rb"[\x20\x09-\x0D]").search


def word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, split block by block so that a very long text is never held as words."""
    at = 0
    while at < len(data):
        gap = _white_space(data, at + TEXT_AT_ONCE)
        end = gap.end() if gap else len(data)
        yield data[at:end].split()
        at = end


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows; empty ones are left out."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word."""
    blocks = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_blocks(data)]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint64)


def sequence_hashes(words: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash of the ``width`` words from every position, joined from two shorter, overlapping sequences."""
    hashes, size = words, 1
    while size < width:
        step = min(size, width - size)
        hashes = hashes[:-step] * (MULTIPLIER + np.uint64(2 * size + 512 * seed)) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        size += step
    hashes = hashes * MULTIPLIER
    return (hashes ^ hashes >> np.uint64(32)).view(np.int64)


def covered_places(n_words: int, width: int) -> np.ndarray:
    """Covered positions from which ``width`` words follow."""
    places = (np.arange(0, n_words, PERIOD)[:, None] + COVER).ravel()
    return places[places <= n_words - width]


def _anchors(rows: DataFrame, least: int) -> DataFrame:
    """``(key, around, doc, version, place)`` of every anchor: hashes of its words and of all within reach."""
    width = least - REACH

    def hashed(found: list) -> pa.RecordBatch:
        flat = np.concatenate([part for *_, words, _ in found for part in (BORDER, words)] + [BORDER])
        ends = np.cumsum([len(words) + REACH for *_, words, _ in found])
        starts = ends - [len(words) for *_, words, _ in found]
        counts = [len(places) for *_, places in found]
        place = np.concatenate([places for *_, places in found])
        at = np.repeat(starts, counts) + place
        doc, version = (np.repeat(np.array([row[k] for row in found], np.int64), counts) for k in (0, 1))
        columns = (sequence_hashes(flat, width, 1)[at], sequence_hashes(flat, width + 2 * REACH, 2)[at - REACH],
                   doc, version.astype(np.int32), place.astype(np.int32))
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", "around", "doc", "version", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for doc, version, text in zip(*batch.columns):
                words = word_hashes(text.as_py())
                if len(words) < least:
                    continue
                found.append((doc.as_py(), version.as_py(), words, covered_places(len(words), width)))
                size += len(words)
                if size >= WORDS_AT_ONCE:
                    yield hashed(found)
                    found, size = [], 0
        if found:
            yield hashed(found)

    usable = rows.where("doc is not null and text is not null").select("doc", "version", "text")
    return usable.mapInArrow(run, "key long, around long, doc long, version int, place int")


def _judged_anchors(anchors: DataFrame) -> DataFrame:
    """``(doc, version, repeated, open)``: places of anchors that an earlier document shares.

    ``repeated`` are those whose whole surroundings an earlier document holds; around the
    ``open`` ones some passages may be repeats, or be repeated later.  Both tables of first
    documents are staged by themselves, so that Spark can split the joins where very many documents hold one anchor.
    ``anchors`` is read twice; hashing the texts again takes less than storing all anchors.
    """
    shared = anchors.groupBy("key").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), (F.min("around") < F.max("around")).alias("differ"))
    shared = stage(shared.where("first < last").drop("last"), "shared-keys")
    met = stage(anchors.join(shared, "key"), "shared-anchors")
    firsts = stage(met.where("differ").groupBy("key", "around").agg(F.min("doc").alias("first")), "first-surroundings")
    judged = met.where("not differ and doc > first").select("doc", "version", "place", F.lit(True).alias("repeated")).unionByName(
        met.where("differ").drop("first").join(firsts, ["key", "around"]).select(
            "doc", "version", "place", (F.col("doc") > F.col("first")).alias("repeated")))
    return judged.groupBy("doc", "version").agg(
        F.collect_list(F.when(F.col("repeated"), F.col("place"))).alias("repeated"),
        F.collect_list(F.when(~F.col("repeated"), F.col("place"))).alias("open"))


def _starts_around(places, n_words: int, least: int) -> np.ndarray:
    """Whether a passage of ``least`` words from each position holds one of the anchors at ``places``."""
    steps = np.zeros(n_words + 1, np.int32)
    places = np.asarray(places, np.int64)
    np.add.at(steps, np.maximum(places - REACH, 0), 1)
    np.add.at(steps, places + 1, -1)
    return np.cumsum(steps)[:n_words - least + 1] > 0


def _open_passages(rows: DataFrame, judged: DataFrame, least: int) -> DataFrame:
    """``(high, low, doc, version, start)``: a 128-bit hash of every passage that must be compared by itself."""
    names = ["high", "low", "doc", "version", "start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for doc, version, text, repeated, open_ in zip(*batch.columns):
                words = word_hashes(text.as_py())
                left = _starts_around(open_.values, len(words), least) & ~_starts_around(repeated.values, len(words), least)
                start = np.flatnonzero(left)
                found.append((*(sequence_hashes(words, least, seed)[start] for seed in (3, 4)), np.full(len(start), doc.as_py()),
                              np.full(len(start), version.as_py(), np.int32), start.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], names)

    asked = rows.join(judged.where(F.size("open") > 0), ["doc", "version"]).select("doc", "version", "text", "repeated", "open")
    return asked.mapInArrow(run, "high long, low long, doc long, version int, start int")


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """``(id, n_words, n_removed, kept)`` for every document.

    A word is removed if ``least`` consecutive words that cover it also stand in a document with
    a smaller id.  Passages never cross documents and are judged on the texts as given;
    repeats inside one document stay.  ``kept`` joins the remaining words by single spaces.
    Words are runs of anything but ASCII white space.

    Null and empty texts have no words.  Rows that share an id do not count as earlier than each other,
    and each is judged on its own text.  A row without an id stays whole and is not compared.  An
    empty table gives an empty result.  ``least`` must exceed 30.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text).alias("version"), F.col(text).cast("binary").alias("text"))
    judged = stage(_judged_anchors(_anchors(rows, least)), "judged-anchors")
    passages = stage(_open_passages(rows, judged, least), "open-passages")
    firsts = passages.groupBy("high", "low").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    later = passages.join(firsts, ["high", "low"]).where("doc > first")
    single = later.groupBy("doc", "version").agg(F.collect_list("start").alias("single"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, texts = [], []
            for text, repeated, starts in zip(*batch.columns[1:]):
                data = text.as_py() or b""
                n_words = sum(map(len, word_blocks(data)))
                gone = np.zeros(n_words, bool)
                if repeated.is_valid or starts.is_valid:
                    begins = _starts_around(repeated.values if repeated.is_valid else (), n_words, least)
                    begins[np.asarray(starts.values if starts.is_valid else (), np.int64)] = True
                    steps = np.zeros(n_words + 1, np.int32)
                    steps[:len(begins)] += begins
                    steps[least:least + len(begins)] -= begins
                    gone = np.cumsum(steps)[:n_words] > 0
                kept, at = [], 0
                for words in word_blocks(data):
                    kept.extend(filter(None, [b" ".join(compress(words, ~gone[at:at + len(words)]))]))
                    at += len(words)
                counts.append((n_words, int(gone.sum())))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(texts, pa.binary())],
                                             ["id", "n_words", "n_removed", "kept"])

    found = rows.join(judged.select("doc", "version", "repeated"), ["doc", "version"], "left").join(single, ["doc", "version"], "left")
    cut = found.select("doc", "text", "repeated", "single").mapInArrow(run, "id long, n_words long, n_removed long, kept binary")
    return cut.withColumn("kept", F.col("kept").cast("string"))
