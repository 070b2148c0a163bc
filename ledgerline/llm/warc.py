"""WARC archives with every record in a gzip member of its own, and an index of where each begins.

Many archives are one gzip stream, in which no record can be reached without inflating all before it.
The normaliser inflates such a file once, in pieces, writes each record as its own member, and puts
an index of offsets beside the archive. Records are then read one by one.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.session import reliable_checkpoint, work_dir

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100
_PIECE = 1 << 20
_INDEX = "archive string, offset long, length long"


#: Schemes that Spark uses for stores which Arrow knows by another one.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path's name there."""
    scheme, colon, rest = path.partition(":")
    if scheme == "dbfs":  # also mounted as a local folder on every machine
        return fs.LocalFileSystem(), "/dbfs/" + rest.lstrip("/")
    if scheme in ("wasb", "wasbs"):
        rest = rest.replace(".blob.", ".dfs.", 1)
    path = _SCHEMES.get(scheme, scheme) + colon + rest
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit names the record with the same payload and leaves its own out."""
    kind, body = ("response", payload) if refers_to is None else ("revisit", b"")
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header and body of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return header, rest[: int(header["Content-Length"])]


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages as one gzip stream. Each attempt has its own file, and only the archive of
    the attempt that Spark accepts is listed."""
    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
    out, pack = None, zlib.compressobj(1, wbits=31)
    for batch in batches:
        for row in batch.to_pylist():
            if out is None:
                store, name = _store(path)
                store.create_dir(os.path.dirname(name))
                out = store.open_output_stream(name, compression=None)
            out.write(pack.compress(record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"])))
    if out is not None:
        out.write(pack.flush())
        out.close()
        yield pa.RecordBatch.from_pydict({"archive": [path]})


def records(stream) -> Iterator[bytes]:
    """The records of a gzip file of one or many members, inflated in pieces."""
    inflate, held = zlib.decompressobj(wbits=31), bytearray()
    while data := stream.read(_PIECE):
        while data:
            held += inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(wbits=31)
            at = 0
            while (end := held.find(b"\r\n\r\n", at)) >= 0:
                size = next(int(x[15:]) for x in bytes(held[at:end]).split(b"\r\n") if x.lower().startswith(b"content-length:"))
                if len(held) < end + 4 + size + 4:
                    break
                yield bytes(held[at : end + size + 8])
                at = end + size + 8
            del held[:at]
    if held or not inflate.eof and inflate.unconsumed_tail:
        raise ValueError("the archive ends within a record")


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column("archive").to_pylist():
            store, name = _store(source)
            part = f".{uuid.uuid4().hex[:8]}.records.warc.gz"
            offsets, lengths, at = [], [], 0
            with store.open_input_stream(name, compression=None) as stream, store.open_output_stream(name + part, compression=None) as out:
                for data in records(stream):
                    pack = zlib.compressobj(6, wbits=31)
                    member = pack.compress(data) + pack.flush()
                    out.write(member)
                    offsets.append(at)
                    lengths.append(len(member))
                    at += len(member)
            with store.open_output_stream(name + part + ".idx", compression=None) as out:
                out.write("".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in zip(offsets, lengths, strict=True)).encode())
            yield pa.RecordBatch.from_pydict({"archive": [source + part] * len(offsets), "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as WARC archives, one gzip stream for each task; returns their paths (``archive``).

    ``pages`` has ``page_id`` (unique), ``url`` and ``html``; a null page has an empty payload. Of equal
    payloads of at least 100 bytes, the page with the smallest id is stored and the others refer to it.
    A page without an id is always stored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumn(
        "digest", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    )
    copies = (
        pages.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    pages = pages.join(copies, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")
    return reliable_checkpoint(pages.mapInArrow(partial(_write, folder=folder), "archive string"))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite archives with a gzip member for each record; returns the index of all records.

    The new archive and its index file (JSON lines of ``offset`` and ``length``) lie beside the old one,
    which stays. Archives are dealt out, since each is read from start to end by one task.
    """
    count = max(1, archives.count())
    return reliable_checkpoint(archives.repartition(count, "archive").mapInArrow(_normalise, _INDEX))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, stream = None, None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["archive"] != name:
                name = row["archive"]
                store, path = _store(name)
                stream = store.open_input_file(path)
            stream.seek(row["offset"])
            header, body = parse(zlib.decompress(stream.read(row["length"]), wbits=31))
            response = header["WARC-Type"] == "response"
            rows.append(
                {
                    "page_id": int(page) if (page := header["WARC-Record-ID"][10:-1]) else None,
                    "payload_bytes": len(body) if response else int(header["X-Payload-Length"]),
                    "payload_digest": hashlib.sha256(body).hexdigest() if response else header["WARC-Payload-Digest"][7:],
                    "record_type": header["WARC-Type"],
                    "refers_to": None if response else int(header["WARC-Refers-To"][10:-1]),
                    "url": header["WARC-Target-URI"],
                    "payload": body if response else None,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_READ) if rows else pa.RecordBatch.from_pylist([], schema=_READ)


_READ = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
)


def read_records(index: DataFrame) -> DataFrame:
    """Read each indexed record by its offset. A revisit has a null ``payload``."""
    return index.mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, normalise the archives, and list their records as read back."""
    archives = write_archives(read(spark, data_dir, "pages"), work_dir(spark, "warc"))
    return read_records(normalise_archives(archives)).drop("url", "payload")
