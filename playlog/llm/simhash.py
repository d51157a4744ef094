"""SimHash near-duplicates through an inverted index over the bytes of the fingerprint.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least ``8 - d``
of their eight positional bytes.  The index posts every distinct fingerprint under
combinations of positional bytes; two fingerprints meeting in a posting have their
shared bytes tallied, pairs below the guaranteed minimum are dropped, and the rest
are verified by bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.components import connected_components
from playlog.session import stage

SEED = 42
BYTES = 8
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle, a
    text without words has fingerprint zero.  Bits are counted in blocks, so the
    memory needed does not grow with 64 times the text.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every document, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(words.as_py(), shingle) for words in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def posting_positions(shared: int, used: int) -> list[tuple[int, ...]]:
    """Few sets of ``used`` byte positions, one of which lies in any ``shared`` positions.

    Sets are chosen greedily by how many of the still uncovered choices they cover.
    """
    open_choices = [set(c) for c in combinations(range(BYTES), shared)]
    chosen = []
    while open_choices:
        best = max(combinations(range(BYTES), used), key=lambda c: sum(choice.issuperset(c) for choice in open_choices))
        chosen.append(best)
        open_choices = [choice for choice in open_choices if not choice.issuperset(best)]
    return chosen


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints differing in at most ``max_bits`` bits.

    Postings use one positional byte fewer than a near pair surely shares, which
    keeps them short; a pair is reported only from the first posting it shares.
    """
    least_shared = BYTES - max_bits
    postings = posting_positions(least_shared, max(1, least_shared - 1))

    def byte(column, position):
        return F.shiftrightunsigned(column, 8 * position).bitwiseAND(F.lit(255))

    def posting(column, positions):
        mask = sum(255 << (8 * p) for p in positions)
        return column.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))

    posted = prints.select("fingerprint", F.posexplode(F.array(*[posting(F.col("fingerprint"), p) for p in postings])).alias("slot", "posted"))
    a, b = posted.alias("x"), posted.alias("y")
    x, y = F.col("x.fingerprint"), F.col("y.fingerprint")
    shared = [(byte(x, p) == byte(y, p)) for p in range(BYTES)]
    tally = sum((s.cast("int") for s in shared[1:]), shared[0].cast("int"))
    differing = x.bitwiseXOR(y)
    first_shared = F.array_position(F.array(*[posting(differing, p) == 0 for p in postings]), True) - 1
    near = (
        (F.col("x.slot") == F.col("y.slot")) & (F.col("x.posted") == F.col("y.posted")) & (x < y)
        & (tally >= least_shared) & (F.bit_count(differing) <= max_bits) & (first_shared == F.col("x.slot"))
    )
    return a.join(b, near).select(x.alias("a"), y.alias("b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links.  Equal fingerprints
    are folded into one before the search, so thousands of copies cost as much as
    one.  Null and blank texts have fingerprint zero and link like any other;
    repeated rows give repeated results; an empty table gives an empty result.
    """
    prints = stage(fingerprints(docs, id_col, text, shingle), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    links = near_fingerprints(distinct, max_bits)
    member = connected_components(links).withColumnsRenamed({"node": "fingerprint", "component": "group"})
    grouped = distinct.join(member, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")
