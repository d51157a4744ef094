"""Byte-level BPE as a finite-state transducer that is built while it runs.

A state is the longest end of what has been read that may still grow into a token.  It knows all
tokens that end here.  Its transitions are determinised on first use and remembered; there are no
more states than starts of tokens.

The encoding of a text always extends the encoding of one of its shorter prefixes by one token,
and two neighbouring tokens fit exactly if merging their bytes gives them back.  So at each byte,
one of the tokens that end here fits what came before it.  A later token can only start where the
state starts or after; tokens before that on which all open readings agree are final and are emitted.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.split_text import PieceCache, matches, pieces

NEVER = 1 << 62
MOST_PAIRS = 1 << 20
BYTES_AHEAD = 1 << 12
TOKENS_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 512


class ByteBpe:
    """Encoder for the tokens and ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._grow_tree()
        self._steps: dict[int, tuple[int, list[tuple[int, int]]]] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self._fits: dict[int, bool] = {}
        self._pieces = PieceCache(self._encode_piece)

    def _grow_tree(self) -> None:
        """The prefix tree of all tokens: children by ``node << 8 | byte``, and each node's string."""
        self._children, self._strings = {}, [b""]
        for token in self.ranks:
            node = 0
            for at, byte in enumerate(token, 1):
                node = self._children.setdefault(node << 8 | byte, len(self._strings))
                if node == len(self._strings):
                    self._strings.append(token[:at])

    def _step(self, state: int, byte: int) -> tuple[int, list[tuple[int, int]]]:
        """The next state, the longest end of the state's string and ``byte`` that starts a token, and all tokens that end there."""
        key = state << 8 | byte
        result = self._steps.get(key)
        if result is None:
            following = self._children.get(key)
            if following is None:
                result = self._step(self._shorter(state), byte) if state else (0, [])
            else:
                result = following, self._endings(following)
            self._steps[key] = result
        return result

    def _endings(self, state: int) -> list[tuple[int, int]]:
        """Length and id of all tokens that end a state's string, the longest first."""
        string = self._strings[state]
        return [(len(string) - k, self.ranks[string[k:]]) for k in range(len(string)) if string[k:] in self.ranks]

    def _shorter(self, state: int) -> int:
        """The longest end of a state's string, but the whole, that starts a token."""
        shorter = 0
        for byte in self._strings[state][1:]:
            shorter, _ = self._step(shorter, byte)
        return shorter

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge gives a token of more than one byte."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Every part that lies at one edge while a token is merged, and the rank that ends it."""
        known = self._edges.get((token, side))
        if known is None:
            part, ends, known = self.tokens[token], NEVER, []
            while True:
                known.append((part, ends))
                if len(part) == 1:
                    break
                part, ends = self._halves(part)[side], self.ranks[part]
            self._edges[token, side] = known
        return known

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``: no merge across the border comes before those inside.

        Of merges of equal rank the leftmost comes first.
        """
        if len(self._fits) >= MOST_PAIRS:
            self._fits.clear()
        rank, right_parts = self.ranks.get, self._edge(right, 0)
        fit = not any((merged := rank(a + b)) is not None and merged < a_ends and merged <= b_ends
                      for a, a_ends in self._edge(left, 1) for b, b_ends in right_parts)
        self._fits[left << 32 | right] = fit
        return fit

    def _encode_match(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern.

        ``last`` holds the last token of the encoding up to each byte that is not final yet.
        """
        ids, last, state, emitted, ahead = [], [], 0, 0, BYTES_AHEAD
        steps, fits = self._steps, self._fits
        for end, byte in enumerate(data):
            end -= emitted
            state, endings = steps.get(state << 8 | byte) or self._step(state, byte)
            for length, token in endings:
                if length <= end:
                    left = last[end - length]
                elif length > end + 1:
                    continue
                elif ids:
                    left = ids[-1]
                else:
                    break
                fit = fits.get(left << 32 | token)
                if fit or fit is None and self._fit(left, token):
                    break
            last.append(token)
            if end >= ahead:
                final = self._agreed(last, len(self._strings[state]))
                ids += self._read_back(last[:final])
                del last[:final]
                emitted += final
                ahead = BYTES_AHEAD + 2 * len(last)
        return ids + self._read_back(last)

    def _agreed(self, last: list[int], open_bytes: int) -> int:
        """How many bytes end where all readings that a later token may follow have a border."""
        borders = set(range(len(last) - open_bytes, len(last) + 1))
        while len(borders) > 1:
            furthest = max(borders)
            borders.remove(furthest)
            borders.add(furthest - len(self.tokens[last[furthest - 1]]))
        return borders.pop()

    def _read_back(self, last: list[int]) -> list[int]:
        """The tokens that lead to the end of ``last``, in order."""
        ids, end = [], len(last)
        while end > 0:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        ids = [i for match in matches(piece) for i in self._encode_match(match.encode("utf-8"))]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for null or empty."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces(text or ""))), np.int32)


class TokenBytes:
    """The bytes of all tokens in one array, for decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of a token stream, in parts, as soon as its characters are complete.

        Bytes that are not UTF-8 become replacement characters.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), TOKENS_AT_ONCE):
            block = ids[at:at + TOKENS_AT_ONCE]
            lengths = self._lengths[block]
            ends = np.cumsum(lengths)
            places = np.repeat(self._starts[block] - ends + lengths, lengths) + np.arange(ends[-1])
            yield decoder.decode(self._bytes[places].tobytes())
        yield decoder.decode(b"", final=True)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_token_bytes(path: str) -> TokenBytes:
    """The decoder of a rank file, kept for all tasks of a worker."""
    return TokenBytes(read_ranks(path))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """The encoder of a rank file, kept for all tasks of a worker."""
    return ByteBpe(read_ranks(path))


def rank_file(folder: str | None = None) -> str:
    """Path of the default vocabulary; ``folder`` defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, ids)`` for every document: the token ids of its whole text, without special tokens.

    Null and empty texts give an empty list; repeated rows give repeated results; an
    empty table gives an empty result.  Every worker must be able to read ``ranks_path``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_ranks(ranks_path)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                rows = [encoder.encode(t) for t in batch.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to rows of ``(id, ids)``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = load_token_bytes(ranks_path)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                rows = (ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32) for ids in batch.column("ids"))
                texts = ["".join(decoder.decode(ids)) for ids in rows]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids array<int>, decoded string")
