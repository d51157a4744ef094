"""Near-duplicate vectors by product quantisation.

Every distinct vector lies in the inverted list of its nearest coarse centroid and is
stored there with a code: for each subspace, the nearest codeword of its residual.  A
query vector probes the lists whose border is near, estimates distances by summing table
entries per code, and compares the survivors exactly.

Both steps lose nothing.  Where two vectors within ``r`` of each other lie in different lists,
the step between them crosses the border, so at least one of the two is within ``r / 2`` of it.
Every vector probes all lists whose border is that near, and so one of the two finds the other.
The estimates are off by no more than the stored vector's own quantisation error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.components import connected_components
from playlog.session import stage

SAMPLE_ROWS = 20_000
SUBSPACES, CODEWORDS = 8, 64
BLOCK = 512
SLACK = 1e-4


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    squares = (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)
    return np.maximum(squares, 0)


@dataclass
class Quantiser:
    """Coarse centroids, and codewords of the residuals for each subspace."""

    centroids: np.ndarray
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 11) -> Quantiser:
        rng = np.random.default_rng(seed)
        centroids = _k_means(sample, lists, rng)
        residuals = sample - centroids[_distances(sample, centroids).argmin(axis=1)]
        parts = np.array_split(np.arange(sample.shape[1]), SUBSPACES)
        return cls(centroids, [_k_means(residuals[:, part], CODEWORDS, rng) for part in parts if len(part)])

    def _parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, np.cumsum([c.shape[1] for c in self.codewords])[:-1], axis=1)

    def codes(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals and the length of what they leave out."""
        nearest = [_distances(part, words).argmin(axis=1) for part, words in zip(self._parts(residuals), self.codewords)]
        kept = np.concatenate([words[code] for words, code in zip(self.codewords, nearest)], axis=1)
        return np.stack(nearest, axis=1), np.linalg.norm(residuals - kept, axis=1)

    def estimates(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of query residuals to coded vectors, by one table per subspace."""
        tables = [_distances(part, words) for part, words in zip(self._parts(residuals), self.codewords)]
        return np.sqrt(sum(table[:, code] for table, code in zip(tables, codes.T)))

    def probes(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """``(home list, near)``: ``near[i, j]`` says that the border with list ``j`` is within half of ``radius``.

        Of two vectors within ``radius`` of each other, at least one is near the other's list.
        """
        squares = _distances(vectors, self.centroids)
        home = squares.argmin(axis=1)
        apart = np.sqrt(_distances(self.centroids[home], self.centroids))
        return home, squares - squares.min(axis=1)[:, None] <= (radius + SLACK) * apart + SLACK


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of up to ``BLOCK`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def _pack(rows: DataFrame) -> DataFrame:
    """Rows ``(list, id, ...)`` as blocks of up to ``BLOCK`` rows of one list, each other column as the bytes of its values."""
    names = [name for name in rows.columns if name != "list"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("list").to_numpy()
            edges = np.append(np.flatnonzero(np.append(True, lists[1:] != lists[:-1])), len(lists))
            cuts = [(a, min(a + BLOCK, z)) for start, z in zip(edges, edges[1:]) for a in range(start, z, BLOCK)]
            columns = [batch.column(name) for name in names]
            values = [(c.flatten() if pa.types.is_list(c.type) else c).to_numpy(zero_copy_only=False).reshape(len(lists), -1) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(lists[a]) for a, _ in cuts], pa.int32()),
                 *(pa.array([v[a:z].tobytes() for a, z in cuts], pa.binary()) for v in values)], ["list", *names])

    ordered = rows.repartition("list", F.pmod(F.xxhash64("id"), F.lit(8))).sortWithinPartitions("list", "id")
    return ordered.mapInArrow(run, ", ".join(["list int", *(f"{name} binary" for name in names)]))


def _local_groups(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(node, smallest node reachable)`` that connect what the given links connect."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    group = np.arange(len(nodes))
    while True:
        smallest = np.minimum(group[a], group[b])
        moved = group.copy()
        np.minimum.at(moved, a, smallest)
        np.minimum.at(moved, b, smallest)
        moved = moved[moved]
        if (moved == group).all():
            return nodes, nodes[group]
        group = moved


def _links(classes: DataFrame, width: int, count: int, least_cosine: float) -> DataFrame:
    """``(id, near, n)``: links among the ``count`` distinct vectors of length ``width``, summed by id and block."""
    usable = classes.where(F.size("vector") == width).select("id", "copies", "vector")
    share = min(1.0, SAMPLE_ROWS / count)
    sample = usable.select("vector").sample(share, seed=3).limit(SAMPLE_ROWS).toArrow() if share < 1 else usable.select("vector").toArrow()
    points = _unit(_matrix(sample.column("vector").combine_chunks(), width))
    quantiser = Quantiser.fit(points, max(1, min(int(count ** 0.5), len(points))))
    radius = float(np.sqrt(2 - 2 * least_cosine))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            points = _unit(_matrix(batch.column("vector"), width))
            home, near = quantiser.probes(points, radius)
            codes, error = quantiser.codes(points - quantiser.centroids[home])
            yield pa.RecordBatch.from_arrays(
                [pa.array(home.astype(np.int32)), *batch.columns, _lists(codes.astype(np.int8)), pa.array(error),
                 _lists(np.packbits(near, axis=1).view(np.int8))],
                ["list", *batch.schema.names, "codes", "error", "near"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            near = batch.column("near").flatten().to_numpy().reshape(batch.num_rows, -1)
            row, lists = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1))
            taken = batch.select(["id", "copies", "vector", "list"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), *taken.columns], ["list", "id", "copies", "vector", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                number = row["list"]
                a, n_a, b, n_b = (np.frombuffer(row[name], np.int64) for name in ("id", "copies", "id2", "copies2"))
                unit_x, unit_y = (_unit(np.frombuffer(row[name]).reshape(-1, width)) for name in ("vector", "vector2"))
                codes = np.frombuffer(row["codes"], np.int8).reshape(len(b), -1)
                estimated = quantiser.estimates(unit_x - quantiser.centroids[number], codes)
                i, j = np.nonzero(estimated <= radius + SLACK + np.frombuffer(row["error"]))
                home = np.frombuffer(row["home"], np.int32)[i]
                asks_back = np.unpackbits(np.frombuffer(row["near"], np.uint8).reshape(len(b), -1), axis=1)[j, home] == 1
                once = (home < number) | ~asks_back | ((home == number) & (a[i] < b[j]))
                i, j = i[once], j[once]
                linked = np.einsum("ij,ij->i", unit_x[i], unit_y[j]) >= least_cosine
                i, j = i[linked], j[linked]
                if not len(i):
                    continue
                nodes, group = _local_groups(a[i], b[j])
                links = np.bincount(np.searchsorted(nodes, a[i]), n_b[j], len(nodes)) + np.bincount(np.searchsorted(nodes, b[j]), n_a[i], len(nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(group), pa.array(links.astype(np.int64))], ["id", "near", "n"])

    columns = "id long, copies long, vector array<double>"
    indexed = stage(usable.mapInArrow(store, f"list int, {columns}, codes array<tinyint>, error double, near array<tinyint>"), "indexed-vectors")
    stored = _pack(indexed)
    asking = _pack(indexed.mapInArrow(probe, f"list int, {columns}, home int"))
    meetings = asking.join(stored.withColumnsRenamed({name: name + "2" for name in ("id", "copies", "vector")}), "list")
    return stage(meetings.mapInArrow(compare, "id long, near long, n long"), "vector-links")


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", least_cosine: float = 0.95) -> DataFrame:
    """``(id, n_links, component_id)`` for every vector.

    Two vectors link when their cosine in double precision is at least ``least_cosine``
    (above 0).  Null, empty and zero vectors and those with null or non-finite components link
    with nothing, and vectors of different lengths not with each other.  Equal vectors are
    compared once and counted as often as they occur; repeated rows count as further
    vectors; an empty table gives an empty result.

    For each length, a quantiser is fitted on a sample of at most ``SAMPLE_ROWS`` vectors; the
    number of lists is the square root of the number of distinct vectors, as far as the sample
    allows.
    Every vector is indexed, and the sample affects speed only.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    sound_rows = rows.where(sound).withColumn("value", F.sha2(F.to_json("vector"), 256))
    classes = stage(sound_rows.groupBy("value").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                    F.any_value("vector").alias("vector")), "distinct-vectors")
    widths = classes.groupBy(F.size("vector").alias("width")).count().where("count > 1").orderBy("width").collect()
    members = rows.where(sound).select("id", F.sha2(F.to_json("vector"), 256).alias("value"))
    found = rows.sparkSession.createDataFrame([], "id long, near long, n long")
    for width, count in widths:
        found = found.unionByName(_links(classes, width, count, least_cosine))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found, "id", "near").withColumnRenamed("node", "id")
    described = classes.select("value", "id", "copies").join(links, "id", "left").join(groups, "id", "left").select(
        "value", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    by_row = members.join(described, "value").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.select("id").join(by_row, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
