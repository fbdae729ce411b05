"""Write web archives (WARC 1.1) compressed with a shared Zstandard dictionary, and read them.

An archive begins with a skippable frame that holds the dictionary; each record after it is a
frame of its own. Payloads that occur several times are stored once, and the other records
refer to that one. Pages are compressed where they are read, so only compressed records are
shuffled to meet the other records of their payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.steps import Steps

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 110_000
#: The dictionary is built from about so many random records, of each at most so many bytes.
SAMPLE_RECORDS, SAMPLE_BYTES = 1_000, 16_384
ARCHIVE_BYTES = 1 << 30
_ID = "<urn:x-record:%s>"


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record(kind: str, record_id: object, url: str | None, date: str, sha1: bytes, size: int, payload: bytes = b"", refers_to: object = None) -> bytes:
    """One WARC record; its HTTP header gives the payload's size in revisits too."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_ID % record_id}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest_text(sha1)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if kind == "revisit":
        head += [f"WARC-Refers-To: {_ID % refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _responses(dictionary: bytes, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _compressor(dictionary)
        for batch in batches:
            digests, sizes, frames = [], [], []
            for key, url, text in zip(batch.column("id").to_pylist(), batch.column("url").to_pylist(), batch.column("payload")):
                payload = (text.as_py() or "").encode()
                sha1 = hashlib.sha1(payload).digest()
                digests.append(sha1)
                sizes.append(len(payload))
                frames.append(compressor.compress(record("response", key, url, date, sha1, len(payload), payload)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(frames, pa.binary())], names=["id", "url", "sha1", "size", "frame"])

    return run


def _archives(folder: str, dictionary: bytes, date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, compressor = TaskContext.get(), _compressor(dictionary)
        store, root = fs.FileSystem.from_uri(folder)
        done, out = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    name = f"{context.partitionId():06d}-{context.taskAttemptId()}-{len(done):04d}.warc.zst"
                    out = store.open_output_stream(f"{root}/{name}")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    done.append([f"{folder}/{name}", 0])
                frame = row["frame"]
                if row["refers_to"] is not None:
                    frame = compressor.compress(record("revisit", row["id"], row["url"], date, row["sha1"], row["size"], refers_to=row["refers_to"]))
                out.write(frame)
                done[-1][1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": p, "records": n} for p, n in done])

    return run


def write_archives(pages: DataFrame, date: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", archive_bytes: int = ARCHIVE_BYTES, least_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row and return the archives: path and number of records.

    ``date`` is the capture time, as 2024-01-31T00:00:00Z. Null payloads are empty. Of equal
    payloads of at least ``least_revisit_bytes``, the record with the largest id is the
    response and the others are revisits of it; rows that repeat that id are responses too.
    A retried task writes new files, and only files of finished tasks are returned. An empty
    table gives no archive. Other columns are ignored.
    """
    steps = Steps(pages, "archives")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), F.col(payload_column).cast("string").alias("payload"))
    count = rows.count()
    sample = rows.where(F.rand(7) < min(1.0, SAMPLE_RECORDS / max(count, 1))).select(F.substring("payload", 1, SAMPLE_BYTES).alias("head"), "url")
    dictionary = build_dictionary([record("response", 0, r.url, date, bytes(20), len(r.head or ""), (r.head or "").encode()) for r in sample.collect()])

    kind = rows.schema["id"].dataType.simpleString()
    frames = rows.mapInArrow(_responses(dictionary, date), f"id {kind}, url string, sha1 binary, size bigint, frame binary")
    digests = rows.select("id", F.unhex(F.sha1(F.encode(F.coalesce("payload", F.lit("")), "utf-8"))).alias("sha1"), F.coalesce(F.octet_length("payload"), F.lit(0)).alias("size"))
    repeated = digests.where(F.col("size") >= least_revisit_bytes).groupBy("sha1").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    repeated = steps.keep("repeated", repeated.where("n > 1").drop("n"))
    refers_to = F.when(F.col("id") != F.col("original"), F.col("original")).alias("refers_to")
    placed = frames.join(repeated, "sha1", "left").select("id", "url", "sha1", "size", refers_to, F.when(refers_to.isNull(), F.col("frame")).alias("frame"))
    folder = f"{steps.folder}/warc"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return steps.keep("index", placed.mapInArrow(_archives(folder, dictionary, date, archive_bytes), "path string, records bigint"))


def read_records(stream) -> Iterator[dict]:
    """The records of one archive, from a binary stream, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = stream.read(size)
    opened = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).stream_reader(stream, read_across_frames=True)
    held = b""
    while True:
        while b"\r\n\r\n" not in held:
            more = opened.read(1 << 16)
            if not more:
                if held:
                    raise ValueError("the archive ends inside a record")
                return
            held += more
        head, _, held = held.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        rest = int(fields["Content-Length"]) + 4 - len(held)
        parts = [held]
        while rest > 0:
            parts.append(opened.read(rest))
            if not parts[-1]:
                raise ValueError("the archive ends inside a record")
            rest -= len(parts[-1])
        held = b"".join(parts)
        block, held = held[: int(fields["Content-Length"])], held[int(fields["Content-Length"]) + 4 :]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield fields | {"payload": payload, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2])}


def _records(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_stream(place) as stream:
                rows, held = [], 0
                for r in read_records(stream):
                    kind, payload = r["WARC-Type"], r["payload"]
                    stated = r["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and digest_text(hashlib.sha1(payload).digest()) != stated:
                        raise ValueError(f"{path}: damaged payload in {r['WARC-Record-ID']}")
                    ids = [r[k][len(_ID) - 3 : -1] if k in r else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    rows.append({"record_id": ids[0], "record_type": kind, "refers_to": ids[1], "url": r.get("WARC-Target-URI"), "payload_digest": stated, "payload_bytes": r["payload_bytes"]} | ({"payload": payload if kind == "response" else None} if with_payload else {}))
                    held += len(payload) if with_payload else 500
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, _schema(with_payload))
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _schema(with_payload))

    return run


def _schema(with_payload: bool) -> pa.Schema:
    names = ["record_id", "record_type", "refers_to", "url", "payload_digest"]
    return pa.schema([(n, pa.string()) for n in names] + [("payload_bytes", pa.int64())] + [("payload", pa.binary())] * with_payload)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives at ``path``, each payload checked against its digest."""
    files = max(1, archives.count())
    schema = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes bigint"
    return archives.select("path").repartition(files).mapInArrow(_records(with_payload), schema + ", payload binary" * with_payload)
