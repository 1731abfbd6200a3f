"""WARC archives: write, normalise to one gzip member per record, read back by offset.

Crawlers often gzip a whole archive as one stream, so nothing in it can be read
without inflating all before it.  ``normalise`` inflates such a file once, in
pieces, gives every record a gzip member of its own and writes beside the new
file an index of where each record lies.  Files are reached through their URI,
so any store that all executors share will do; a file's name is new for every
attempt, and only finished attempts are named in a result, so a task that runs
again harms nothing.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.context import new_output_dir
from sparkwell.sources.tables import read_table

GZIP = 31
LEVEL = 3
READ_BYTES = 1 << 20
RECORDS_AT_ONCE = 200
#: Payloads from this size on are stored once; later captures only refer to them.
REVISIT_BYTES = 1000
HEADER_END = b"\r\n\r\n"
INDEX = "archive string, offset bigint, length bigint, record_id string"
READ = "record_id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"


def _open(uri: str, write: bool = False):
    store, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    if write:
        store.create_dir(path.rpartition("/")[0], recursive=True)
        return store.open_output_stream(path, compression=None)
    return store.open_input_file(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return head.encode() + b"\r\n" + block + HEADER_END


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write one whole-file gzip archive per partition of ``pages``; returns their URIs as column ``archive``.

    ``pages`` has page_id, url, html, digest and refers_to; NULL html is an empty payload.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in batches:
            for start in range(0, len(batch), RECORDS_AT_ONCE):
                if out is None:
                    out, gzip = _open(uri, write=True), zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                for row in batch.slice(start, RECORDS_AT_ONCE).to_pylist():
                    payload = (row["html"] or "").encode()
                    packed = record(row["page_id"], row["url"], payload, row["digest"], row["refers_to"], date)
                    out.write(gzip.compress(packed))
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([uri])], ["archive"])

    return pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "archive string")


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream of inflated bytes into whole records by their own lengths."""
    held, need = bytearray(), None
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                end = held.find(HEADER_END)
                if end < 0:
                    break
                length = re.search(rb"(?im)^Content-Length:\s*(\d+)", held[:end])
                need = end + 2 * len(HEADER_END) + int(length[1])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError(f"archive ends within a record: {len(held)} bytes are left")


def inflated(file) -> Iterator[bytes]:
    """Inflate a gzip file piece by piece; it may be one member or many."""
    unzip = zlib.decompressobj(GZIP)
    while data := file.read(READ_BYTES):
        while data:
            yield unzip.decompress(data)
            data = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(GZIP)


def _field(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":\s*(.*?)\r?$", head)
    return found[1].decode() if found else None


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each file of column ``archive`` into ``folder`` with a gzip member per record.

    Writes ``<name>.warc.gz`` and ``<name>.index.jsonl`` and returns the index: archive, offset,
    length and record_id.  Files are spread over tasks; each is inflated once and never held whole.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["archive"].to_pylist():
                name = f"{folder}/{uuid.uuid4().hex}"
                target, offset, rows = f"{name}.warc.gz", 0, []
                with _open(source) as file, _open(target, write=True) as out, _open(f"{name}.index.jsonl", write=True) as index:
                    for packed in records(inflated(file)):
                        gzip = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = gzip.compress(packed) + gzip.flush()
                        out.write(member)
                        head = packed[: packed.find(HEADER_END)]
                        row = {"archive": target, "offset": offset, "length": len(member), "record_id": _field(head, "WARC-Record-ID")}
                        index.write(json.dumps(row).encode() + b"\n")
                        rows.append(row)
                        offset += len(member)
                yield pa.RecordBatch.from_pylist(rows, _schema(INDEX))

    # The names are few bytes, so adaptive execution would put all archives into one task without a stated number.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks, "archive").mapInArrow(rewrite, INDEX)


def _schema(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in fields.split(", "))])


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record from its own member; a response whose payload differs from its digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file = None, None
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if place["archive"] != uri:
                    uri, file = place["archive"], _open(place["archive"])
                file.seek(place["offset"])
                packed = zlib.decompress(file.read(place["length"]), GZIP)
                head, _, rest = packed.partition(HEADER_END)
                http, _, payload = rest[: -len(HEADER_END)].partition(HEADER_END)
                digest = base64.b32decode(_field(head, "WARC-Payload-Digest").removeprefix("sha1:")).hex()
                kind = _field(head, "WARC-Type")
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{place['record_id']} in {uri} has another payload than its digest says")
                size = int(_field(http, "Content-Length"))
                rows.append((_field(head, "WARC-Record-ID"), kind, _field(head, "WARC-Refers-To"), size, digest))
            columns = [pa.array(column, kind.type) for column, kind in zip(zip(*rows), _schema(READ))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(columns, schema=_schema(READ))

    return index.mapInArrow(read, READ)


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` (SHA-1 of the html) and ``refers_to``: of equal large payloads, the one with the largest page_id.

    Only payloads that occur more than once are joined back, so a payload of any number of pages is one row there.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    large = hashed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes)
    shared = (
        large.groupBy("digest").agg(F.max("page_id").alias("last_id"), F.count("*").alias("copies")).where("copies > 1")
    ).select("digest", "last_id")
    refers = F.when(~F.col("last_id").eqNullSafe(F.col("page_id")), F.col("last_id"))
    return hashed.join(shared, "digest", "left").withColumn("refers_to", refers).drop("last_id")


def archive_pages(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Archive ``pages`` under ``folder`` and return what reading the normalised archives gives, one row per page."""
    archives = write_archives(with_revisits(pages), f"{folder}/whole", date).checkpoint()
    index = normalise(archives, f"{folder}/records").checkpoint()
    return read_records(index)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, normalise them and report each record as read back."""
    date = spark.sql("select date_format(to_utc_timestamp(now(), current_timezone()), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    found = archive_pages(read_table(spark, data_dir, "pages"), new_output_dir(spark, "warc"), date)

    def page(column: str):
        return F.regexp_extract(column, r"(\d+|-\d+)>$", 1).try_cast("bigint")

    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
