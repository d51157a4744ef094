"""Spelling variants: words of a vocabulary that differ by one letter, and the most usual form of each.

The vocabulary is a finite-state acceptor.  Composed with a machine that makes exactly one
edit and with itself again, it accepts the pairs of words that are one edit apart.  The
composition is split by its initial states: an edit leaves the first or the last half of a word
as it is, so words that share a half form a machine of their own, which starts where
that half has been read.  No machine holds more words than share one half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import stage

#: Latin letters, accented ones included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
ROWS_AT_ONCE = 1 << 16


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, run, n)``: the distinct runs of Latin letters in every text and how often each occurs; A-Z are lower-cased.

    Null and empty texts have none.
    """
    def table(ids: list, runs: list, counts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(runs, pa.string()), pa.array(counts, pa.int64())], ["id", "run", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, runs, counts = [], [], []
        for batch in batches:
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                found = Counter(map(re.Match.group, LETTERS.finditer((text.as_py() or b"").lower().decode())))
                ids += [id_] * len(found)
                runs += found.keys()
                counts += found.values()
                if len(ids) >= ROWS_AT_ONCE:
                    yield table(ids, runs, counts)
                    ids, runs, counts = [], [], []
        yield table(ids, runs, counts)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, run string, n long")


class Acceptor:
    """The smallest acyclic automaton of a sorted list of distinct words."""

    def __init__(self, words: list[str]):
        numbers: dict[tuple, int] = {}
        open_states, before = [[False, []]], ""

        def number(state: list) -> int:
            return numbers.setdefault((state[0], tuple(state[1])), len(numbers))

        def close(kept: int) -> None:
            """Number the states of the last word beyond its first ``kept`` letters; equal ones become one."""
            while len(open_states) > kept + 1:
                done = number(open_states.pop())
                open_states[-1][1].append((before[len(open_states) - 1], done))

        for word in words:
            shared = len(commonprefix((before, word)))
            close(shared)
            open_states += [[False, []] for _ in word[shared:]]
            open_states[-1][0], before = True, word
        close(0)
        self.start = number(open_states[0])
        self.accepts = [accepts for accepts, _ in numbers]
        self.arcs = [dict(arcs) for _, arcs in numbers]
        self._edits: dict[int, list[tuple[str, str]]] = {}

    def _common(self, a: int, b: int) -> Iterator[str]:
        """Every ending accepted from both states."""
        ahead = [(a, b, "")]
        while ahead:
            a, b, read = ahead.pop()
            if self.accepts[a] and self.accepts[b]:
                yield read
            others = self.arcs[b]
            ahead += [(to, others[letter], read + letter) for letter, to in self.arcs[a].items() if letter in others]

    def _edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings from a state whose first letters are the edit: one replaced or, in the first of a pair, one more.

        A letter more among equal ones counts as the last of them, so each pair comes once.
        """
        found = self._edits.get(state)
        if found is None:
            arcs = list(self.arcs[state].items())
            found = [(a + end, b + end) for i, (a, to_a) in enumerate(arcs) for b, to_b in arcs[:i] for end in self._common(to_a, to_b)]
            found += [(a + end, end) for a, to_a in arcs for end in self._common(to_a, state) if end[:1] != a]
            self._edits[state] = found
        return found

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that differ by one edit; the longer word comes first."""
        ahead = [(self.start, "")]
        while ahead:
            state, read = ahead.pop()
            for a, b in self._edited(state):
                yield read + a, read + b
            ahead += [(to, read + letter) for letter, to in self.arcs[state].items()]


def _pairs_of_group(size: int, first_half: bool, counts: dict[str, int]) -> Iterator[tuple[str, str]]:
    """Near pairs, the shorter of ``size`` letters, among words that share their first or last ``size // 2`` letters.

    Words that share both halves are left to the group of the first.
    """
    half = size // 2
    if first_half:
        rests = sorted(word[half:] for word in counts)
        shared = next(iter(counts))[:half]
        pairs = ((shared + a, shared + b) for a, b in Acceptor(rests).near_pairs())
    else:
        rests = sorted(word[::-1][half:] for word in counts)
        shared = next(iter(counts))[-half:]
        pairs = ((a[::-1] + shared, b[::-1] + shared) for a, b in Acceptor(rests).near_pairs())
    return ((a, b) for a, b in pairs if len(b) == size and (first_half or a[:half] != b[:half]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every ordered pair of words one edit apart, with the count of the second.

    ``vocabulary`` holds distinct words of two code points or more as ``(word, n)``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list) -> pa.RecordBatch:
            word, near, n = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())], ["word", "near", "near_n"])

        group, counts, rows = None, {}, []
        for batch in batches:
            for size, first_half, half, word, n in zip(*(column.to_pylist() for column in batch.columns)):
                if group != (size, first_half, half):
                    if len(counts) > 1:
                        for a, b in _pairs_of_group(*group[:2], counts):
                            rows += [(a, b, counts[b]), (b, a, counts[a])]
                            if len(rows) >= ROWS_AT_ONCE:
                                yield table(rows)
                                rows = []
                    group, counts = (size, first_half, half), {}
                counts[word] = n
        if len(counts) > 1:
            rows += [row for a, b in _pairs_of_group(*group[:2], counts) for row in ((a, b, counts[b]), (b, a, counts[a]))]
        yield table(rows)

    length = F.char_length("word")
    sized = vocabulary.withColumn("size", F.explode(F.array(length, length - 1))).where("size > 1")
    sided = sized.withColumn("first_half", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.expr("if(first_half, left(word, size div 2), right(word, size div 2))")
    return (sided.select("size", "first_half", half.alias("half"), "word", "n")
            .repartition("size", "first_half", "half").sortWithinPartitions("size", "first_half", "half")
            .mapInArrow(run, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms ``(word, form)`` of every word end.

    Each round doubles the steps taken, so their number is the logarithm of the longest chain.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def spelling_variants(runs: DataFrame, least_letters: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``runs`` (``run``, ``n``).

    ``n`` counts the word, ``n_near`` the words that differ from it by exactly one inserted,
    deleted or replaced code point.  ``form`` is the most frequent of these (of equally frequent
    ones the first in code-point order) if it is at least ``least_ratio`` times as frequent, else null;
    ``root`` is where forms of forms end, or the word itself.  Words below ``least_letters``
    code points or ``least_count`` occurrences are left out.  Null runs are ignored, repeated rows add up,
    and an empty table gives an empty result.
    """
    counted = runs.where(F.char_length("run") >= max(2, least_letters)).groupBy(F.col("run").alias("word")).agg(F.sum("n").alias("n"))
    vocabulary = stage(counted.where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.order") >= least_ratio * F.col("n")
    described = stage(vocabulary.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "forms")
    roots = _roots(described.where("form is not null"))
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
