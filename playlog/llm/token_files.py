"""Token sequences of equal length in Arrow files.

Documents are encoded in ascending id order and cut into sequences of a fixed
length.  Every file holds record batches of two fixed-size-list columns, ``ids`` and
``mask`` (false for the padding that fills the last sequence), so any sequence can be
mapped into memory without copying.  A document index gives the place of every
document: its file and the position of its first token there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.shared_files import locate, new_file
from playlog.llm.split_text import PieceCache, matches, pieces
from playlog.session import job_folder, stage

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + place for place, byte in enumerate(others)}


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tuple[PieceCache, type]:
    """Packed ids by piece of text, and the smallest unsigned type that holds every id.

    The model is asked for one match of the split pattern at a time, so strings that
    look like special tokens are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    kind = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    shown, tokenize = byte_letters(), tokenizer.model.tokenize

    def encode(piece: str) -> bytes:
        words = (match.encode().decode("latin-1").translate(shown) for match in matches(piece))
        return np.array([token.id for word in words for token in tokenize(word)], kind).tobytes()

    return PieceCache(encode), kind


class SequenceWriter:
    """Writes a stream of token ids as fixed-length sequences of one Arrow file."""

    def __init__(self, path: str, kind: type, length: int):
        system, name = locate(path)
        self._length, self._kind = length, kind
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self._out = system.open_output_stream(name, compression=None)
        self._file = pa.ipc.new_file(self._out, self._schema)
        self._held: list[np.ndarray] = []
        self._count = 0
        self.position = 0

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._count += len(ids)
        self.position += len(ids)
        if self._count >= self._length * SEQUENCES_PER_BATCH:
            self._flush(final=False)

    def _flush(self, final: bool) -> None:
        """Write whole batches; all batches but the last of a file hold equally many sequences."""
        ids, size = np.concatenate(self._held), self._length * SEQUENCES_PER_BATCH
        for at in range(0, len(ids) if final else len(ids) - size + 1, size):
            block = ids[at:at + size]
            padded = np.zeros(-(-len(block) // self._length) * self._length, self._kind)
            padded[:len(block)] = block
            mask = np.arange(len(padded)) < len(block)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(v), self._length) for v in (padded, mask)]
            self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        rest = ids[len(ids) // size * size:].copy()
        self._held, self._count = [rest], len(rest)

    def close(self) -> None:
        if self._count:
            self._flush(final=True)
        self._file.close()
        self._out.close()


def write_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                    text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write all documents as sequence files; returns ``(id, file, position, n_tokens, start)``.

    ``end_id`` follows every document.  ``position`` is the document's place in its
    file, ``start`` its place in the whole stream.  Null and empty texts hold just the
    end id; rows that share an id follow each other in text order; an empty table
    writes no file.  A retried task writes a new file, and only files named in the
    returned index count.
    """
    folder = job_folder(docs.sparkSession, "token-sequences")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kind = load_tokenizer(tokenizer_path)
        end = np.array([end_id], kind).tobytes()
        part, path, writer = TaskContext.get().partitionId(), None, None
        for batch in batches:
            if writer is None and batch.num_rows:
                path = new_file(folder, "tokens", part, ".arrow")
                writer = SequenceWriter(path, kind, length)
            positions, counts = [], []
            for words in batch.column("text"):
                positions.append(writer.position)
                found = map(known.__getitem__, pieces(words.as_py() or ""))
                writer.add(np.frombuffer(b"".join([*found, end]), kind))
                counts.append(writer.position - positions[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([part] * len(counts), pa.int32()), pa.array([path] * len(counts), pa.string()),
                 pa.array(positions, pa.int64()), pa.array(counts, pa.int64())],
                ["id", "part", "file", "position", "n_tokens"])
        if writer is not None:
            writer.close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    index = stage(ordered.mapInArrow(run, "id long, part int, file string, position long, n_tokens long"), "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return index.join(files, "part").select(
        "id", "file", "position", "n_tokens", (F.col("before") + F.col("position")).alias("start"))


def read_tokens(index: DataFrame) -> DataFrame:
    """Add ``tokens`` to rows of a document index: the ids as little-endian unsigned 32-bit numbers.

    Only the batches that hold a document are read; local files are mapped into memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader, size = None, None, 0
        for batch in batches:
            found = []
            for file, position, count in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "n_tokens"))):
                if file != name:
                    system, path = locate(file)
                    local = system.type_name == "local"
                    name, reader = file, pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
                    size = reader.schema.field("ids").type.list_size * SEQUENCES_PER_BATCH
                blocks = range(position // size, (position + count - 1) // size + 1)
                ids = [reader.get_batch(k).column("ids").flatten().to_numpy()[max(0, position - k * size):position + count - k * size]
                       for k in blocks]
                found.append(np.concatenate(ids).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "tokens"])

    rows = index.select("id", "file", "position", "n_tokens", "start")
    return rows.mapInArrow(run, "id long, file string, position long, n_tokens long, start long, tokens binary")
