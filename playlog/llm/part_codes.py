"""Short codes for vectors: every part of a vector is named by the nearest entry of a codebook.

Components are rounded to integers, so many vectors agree in a part, or in its first dimensions.
The distinct parts of a block form a trie with one level per dimension.  A depth-first
walk gives every node its distances to all codebook entries over the dimensions so far: those
of its parent plus one dimension.  What two parts have in common is thus worked out once.
At a leaf, the smallest distance picks the entry, and the part counts as often as it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import stage

SCALE = 256
LARGEST = 4096
VALUES_AT_ONCE = 1 << 21
SMALL_SUBTREE = 2048


def part_trie(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of ``parts`` in lexicographic order, how often each occurs, and each row's place among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], np.bincount(place), place


def _finish(leaves: np.ndarray, depth: int, reached: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and its distance for all leaves below a node, level by level."""
    distances, node = reached[None, :], np.zeros(len(leaves), np.int64)
    new = np.append(True, np.zeros(len(leaves) - 1, bool))
    for level in range(depth, leaves.shape[1]):
        new[1:] |= leaves[1:, level] != leaves[:-1, level]
        distances = distances[node[new]] + (leaves[new, level][:, None] - entries[:, level]) ** 2
        node = np.cumsum(new) - 1
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(leaves)), nearest]


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (of equally near ones the first) and squared distance for every leaf of a trie.

    The walk holds the distances of the open nodes on its way and of one small subtree.
    """
    nearest, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    ahead = [(0, len(leaves), 0, np.zeros(len(entries), np.int64))]
    while ahead:
        start, end, depth, reached = ahead.pop()
        if end - start <= SMALL_SUBTREE:
            nearest[start:end], distance[start:end] = _finish(leaves[start:end], depth, reached, entries)
            continue
        values = leaves[start:end, depth]
        edges = [start, *(np.flatnonzero(values[1:] != values[:-1]) + start + 1).tolist(), end]
        ahead += [(a, z, depth + 1, reached + (leaves[a, depth] - entries[:, depth]) ** 2)
                  for a, z in reversed(list(zip(edges, edges[1:])))]
    return nearest, distance


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """Batches joined into blocks of a bounded number of vector components."""
    held, rows, most = [], 0, max(1, VALUES_AT_ONCE // width)
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            held.append(batch.slice(at, most))
            rows += held[-1].num_rows
            if rows >= most:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _cells(block: pa.Table, width: int) -> np.ndarray:
    return block.column("cells").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _refined(vectors: DataFrame, codebooks: list[np.ndarray], cuts: np.ndarray) -> list[np.ndarray]:
    """Codebooks with every entry moved to the rounded-down mean of the parts nearest to it.

    Tasks return one sum per entry; entries without parts stay.
    """
    width = sum(c.shape[1] for c in codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for block in _blocks(batches, width):
            for total, entries, parts in zip(sums, codebooks, np.split(_cells(block, width), cuts, axis=1)):
                leaves, copies, _ = part_trie(parts)
                nearest, _ = nearest_entries(leaves, entries)
                np.add.at(total, nearest, np.column_stack((leaves, np.ones_like(copies))) * copies[:, None])
        rows = [(part, entry, at, int(value)) for part, total in enumerate(sums) for (entry, at), value in np.ndenumerate(total) if value]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else ((),) * 4, (pa.int32(),) * 3 + (pa.int64(),))],
                                         ["part", "entry", "at", "value"])

    summed = vectors.select("cells").mapInArrow(run, "part int, entry int, at int, value long").groupBy("part", "entry", "at").agg(F.sum("value"))
    sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
    for part, entry, at, value in summed.collect():
        sums[part][entry, at] = value
    return [np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), entries) for total, entries in zip(sums, codebooks)]


def _coded(vectors: DataFrame, codebooks: list[np.ndarray], cuts: np.ndarray) -> DataFrame:
    """Add ``code`` and ``error`` to all vectors."""
    width = sum(c.shape[1] for c in codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, width):
            codes, errors = [], np.zeros(block.num_rows, np.int64)
            for entries, parts in zip(codebooks, np.split(_cells(block, width), cuts, axis=1)):
                leaves, _, place = part_trie(parts)
                nearest, distance = nearest_entries(leaves, entries)
                codes.append(nearest[place].astype(np.uint8))
                errors += distance[place]
            code = pa.array([row.tobytes() for row in np.stack(codes, axis=1)], pa.binary())
            done = pa.table([block.column("id"), block.column("label"), code, pa.array(errors)], ["id", "label", "code", "error"])
            yield from done.combine_chunks().to_batches()

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("id", "label", "cells").mapInArrow(run, f"id long, label {kind}, code binary, error long")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``(id, label, code, error, label_error, codebooks)`` for every vector.

    A component ``x`` counts as the integer ``floor(256 * x)``.  ``code`` has one byte per part:
    the entry nearest to it; ``error`` is the squared distance left over, ``label_error`` its sum
    over equal labels, nulls together.  ``codebooks`` is a digest of all codebooks.  These start
    from the vectors with the smallest ids and are refined ``rounds`` times, each time over all vectors.

    Null vectors and those with null or non-finite components are left out; components beyond
    4096 count as 4096.  Vectors of each length have codebooks of their own; of a length that
    ``parts`` does not divide, the first parts are longer by one, and one shorter than ``parts`` has
    fewer parts.  Repeated rows count each on their own; an empty table gives an empty result.
    ``entries`` is at most 256.
    """
    x = F.col(vector).cast("array<double>")
    sound = F.coalesce((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))
    cell = lambda v: F.floor(F.least(F.greatest(v, F.lit(-LARGEST)), F.lit(LARGEST)) * SCALE).cast("int")
    usable = stage(vectors.where(sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label).alias("label"), F.transform(x, cell).alias("cells")), "vector-cells")
    result = None
    for (width,) in usable.select(F.size("cells")).distinct().orderBy(F.size("cells")).collect() or [(parts,)]:
        same = usable.where(F.size("cells") == width)
        first = np.array([row.cells for row in same.orderBy("id", "cells").limit(entries).collect()], np.int64).reshape(-1, width)
        groups = np.array_split(np.arange(width), min(parts, width))
        cuts = np.cumsum([len(g) for g in groups])[:-1]
        codebooks = np.split(first, cuts, axis=1)
        for _ in range(rounds):
            codebooks = _refined(same, codebooks, cuts)
        digest = hashlib.sha256(",".join(str(v) for book in codebooks for v in book.ravel()).encode()).hexdigest()
        coded = _coded(same, codebooks, cuts).withColumn("codebooks", F.lit(digest))
        result = coded if result is None else result.unionByName(coded)
    result = stage(result, "vector-codes")
    errors = result.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return result.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select("id", "label", "code", "error", "label_error", "codebooks")
