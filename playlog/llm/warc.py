"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that are compressed independently.  A seek table in a
skippable frame at the end of the file lists the sizes of all frames, so one record is
read by decompressing one frame.  The record index maps every record to its bundle,
frame and place inside the decompressed frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.shared_files import locate, new_file
from playlog.session import job_folder, stage

FRAME_BYTES = 1 << 20
#: Numbers of the seekable format: skippable frame, end of the seek table.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:page:"


class BundleWriter:
    """Appends records to one bundle; ``add`` returns frame, place and length of the record."""

    def __init__(self, path: str):
        system, name = locate(path)
        self._out = system.open_output_stream(name, compression=None)
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._open, self._size = [], 0
        self._frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int, int]:
        place = (len(self._frames), self._size, len(record))
        self._open.append(record)
        self._size += len(record)
        if self._size >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        data = self._compressor.compress(b"".join(self._open))
        self._out.write(data)
        self._frames.append((len(data), self._size))
        self._open, self._size = [], 0

    def close(self) -> None:
        if self._open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self._out.close()


class BundleReader:
    """Reads frames of one bundle by number, found through its seek table."""

    def __init__(self, path: str):
        system, name = locate(path)
        self._file = system.open_input_file(name)
        end = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        self._sizes = [size for size, _ in struct.iter_unpack("<II", self._at(end - 9 - 8 * count, 8 * count))]
        self._starts = [0, *accumulate(self._sizes)]

    def _at(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self._at(self._starts[number], self._sizes[number]))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that names the response with the same payload."""
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    block = HTTP_HEAD
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """Payload (null for a revisit), its length and digest, type and reference of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None:
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        payload, size, digest = None, int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {"payload": payload, "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to[1:-1].removeprefix(RECORD_ID))}


def write_archives(pages: DataFrame, id_col: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page; returns the index ``(id, bundle, frame, place, length)``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with
    the largest id is stored as response and the others refer to it.  A null html is an
    empty payload, a null url leaves out the target address; rows repeated with the same
    id and payload are all responses if their id is the largest; an empty table writes no
    bundle.  Only the ids of repeated payloads take part in a join.  A retried task writes
    a new bundle, and only bundles named in the index count.
    """
    folder = job_folder(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("sha1").agg(
        F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(repeated, "sha1", "left").select(
        "id", "url", "payload", "sha1", F.when(F.col("original") != F.col("id"), F.col("original")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = writer = None
        for batch in batches:
            if writer is None and batch.num_rows:
                path = new_file(folder, "pages", TaskContext.get().partitionId(), ".warc.zst")
                writer = BundleWriter(path)
            places = []
            for id_, address, payload, sha1, refers_to in zip(*(column for column in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                places.append(writer.add(warc_record(id_.as_py(), address.as_py(), payload.as_py(), digest, refers_to.as_py(), date)))
            frame, place, length = (pa.array(v, pa.int64()) for v in (zip(*places) if places else ((), (), ())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([path] * len(places), pa.string()), frame, place, length],
                ["id", "bundle", "frame", "place", "length"])
        if writer is not None:
            writer.close()

    return stage(marked.mapInArrow(run, "id long, bundle string, frame long, place long, length long"), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """``(id, payload, payload_bytes, payload_digest, record_type, refers_to)`` of the records in an index.

    Each frame is decompressed once for records that follow each other in the index.
    The payload of a revisit is null; its length and digest are those of the response.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = reader = number = frame = None
        for whole in batches:
            for batch in (whole.slice(at, 256) for at in range(0, whole.num_rows, 256)):
                records = []
                for row in batch.to_pylist():
                    if row["bundle"] != bundle:
                        bundle, reader, number = row["bundle"], BundleReader(row["bundle"]), None
                    if row["frame"] != number:
                        number, frame = row["frame"], reader.frame(row["frame"])
                    records.append({"id": row["id"]} | read_record(frame[row["place"]:row["place"] + row["length"]]))
                yield pa.RecordBatch.from_pylist(records, schema)

    schema = pa.schema([("id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    rows = index.select("id", "bundle", "frame", "place", "length")
    return rows.mapInArrow(run, "id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
