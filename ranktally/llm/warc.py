"""WARC archives: written by the executors, read back record by record.

Every record is a gzip member of its own, so a reader can start at any of
them, and a broken record costs no other.  Of pages with the same payload one
is a full response record; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, resolved, ship_package

ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 16
BREAK = b"\r\n\r\n"
ID = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(key: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A record as a gzip member; with ``response``, a revisit of that page, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + BREAK
    block = http if response is not None else http + payload
    fields = {"WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": ID.format("" if key is None else key), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if response is not None:
        fields |= {"WARC-Refers-To": ID.format(response), "WARC-Profile": SAME_PAYLOAD}
    fields |= {"WARC-Payload-Digest": f"sha1:{sha1(payload)}", "WARC-Block-Digest": f"sha1:{sha1(block)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "\r\n".join(f"{name}: {value}" for name, value in fields.items())
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress(head.encode() + BREAK + block + BREAK) + deflate.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}


def records(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields with lower-case names, block) of each record of an archive, in order.

    The archive is read and inflated in chunks.  A record whose length or
    block digest isn't what its header says, or that breaks off, is an error.
    """
    data = stream.read(CHUNK)
    while data:
        inflate, parts, held = zlib.decompressobj(wbits=31), [], 0
        head, wanted = b"", None
        while not inflate.eof:
            if not data and not (data := stream.read(CHUNK)):
                raise ValueError("the archive breaks off within a record")
            parts.append(inflate.decompress(data))
            held += len(parts[-1])
            data = inflate.unused_data
            if wanted is None and BREAK in (start := b"".join(parts)):
                head, _, rest = start.partition(BREAK)
                fields = _fields(head)
                wanted = int(fields["content-length"]) + len(BREAK)
                parts, held = [rest], len(rest)
            if wanted is not None and held > wanted:
                raise ValueError(f"record {fields.get('warc-record-id')} is longer than its Content-Length")
        block = b"".join(parts)
        if wanted is None or held != wanted or not block.endswith(BREAK):
            raise ValueError("a record is shorter than its Content-Length")
        block = block[:-len(BREAK)]
        if fields.get("warc-block-digest") not in (None, f"sha1:{sha1(block)}"):
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't match its digest")
        yield fields, block
        data = data or stream.read(CHUNK)


def write_archives(df: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row as a record to new archives under ``folder``; returns (path, records) of each archive.

    Among payloads that are equal and have ``least_bytes`` or more, the row
    with the largest key is the response and rows with smaller keys revisit
    it; shorter payloads are always responses.  A null payload is an empty
    one, a row without a key is a response that nothing refers to, and rows
    that share the largest key are all responses.  Only archives of finished
    tasks are in the result; what a lost task has left is not referred to.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = f"{resolved(spark, folder)}/archives-{uuid.uuid4().hex}"
    rows = df.select(df[key].cast("long").alias("key"), df[url].alias("url"), F.coalesce(df[payload].cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    shared = materialize(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                         .agg(F.max("key").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1 and response is not null").drop("n"))
    rows = rows.join(shared, "digest", "left").select("key", "url", "payload", F.when(F.col("key") < F.col("response"), F.col("response")).alias("response"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        rows = (row for batch in batches for at in range(0, len(batch), 100) for row in batch.slice(at, 100).to_pylist())
        for first in rows:
            name = f"{uuid.uuid4().hex}.warc.gz"
            size = count = 0
            with fs.open_output_stream(f"{base}/{name}", compression=None) as out:
                for row in itertools.chain([first], rows):
                    data = encode_record(row["key"], row["url"], row["payload"], row["response"], date)
                    out.write(data)
                    size, count = size + len(data), count + 1
                    if size >= ARCHIVE_BYTES:
                        break
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    return materialize(rows.mapInArrow(run, "path string, records long"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, one after the other in each archive.

    Returns (key, url, record_type, refers_to, payload_bytes, payload_digest,
    payload).  Length and digest are those of the full payload, for revisits
    too, whose ``payload`` is null; those of responses are checked.  Without
    ``payloads`` that column is null throughout.
    """
    ship_package(archives.sparkSession)
    schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn and urn != "<urn:page:>" else None

    def parsed(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(BREAK)
        size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        response = fields["warc-type"] == "response"
        if response and (len(payload) != size or sha1(payload) != digest):
            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its header")
        return (number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], number(fields.get("warc-refers-to")),
                size, digest, payload if response and payloads else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            fs, name = pafs.FileSystem.from_uri(path)
            with fs.open_input_stream(name, compression=None) as stream:
                found = itertools.starmap(parsed, records(stream))
                while some := list(itertools.islice(found, 200)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    paths = archives.select("path").repartition(max(1, archives.count()))
    return paths.mapInArrow(run, "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
