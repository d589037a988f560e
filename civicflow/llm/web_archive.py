"""Writes pages to WARC archives and reads captures back through a two-level index.

Archives are ordinary .warc.gz files with one compressed member per record.  Of
pages with equal payloads the one with the smallest key is stored in full and the
others as revisit records that refer to it.

The index lists every record under its URL with the host reversed, so that the
captures of a domain lie together.  The sorted lines are kept in compressed
blocks; a sparse directory holds the first key of each block.  A lookup searches
the directory by bisection, opens one block, finds the line by bisection again and
reads just that byte range of the archive.

Archives and index lie in a folder that all executors share.  Records are written
under names of their own per task attempt and found through the index only, so a
task that runs twice leaves an unused file and no wrong result.

A null payload counts as empty and a null URL as "".  Repeated rows give one
record each.  Rows with a null key are stored, never referred to unless all rows
with that payload lack a key, and come back with a null key.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored
from civicflow.session import output_dir

BLOCK_LINES = 1_000
#: With more records blocks grow instead, so that the directory fits a broadcast: about 20 MB at most.
MAX_DIRECTORY = 100_000
FILE_BYTES = 1 << 30
URL_KEY_CHARS = 120

LOCATION = "index_key string, file string, at long, size long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as Spark gives it."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def index_key(url: str | None, key: str | None) -> str:
    """Sort key of a capture: reversed host and path, a digest for what is cut off, and the page's key."""
    url = url or ""
    try:
        parts = urlsplit(url)
        host, rest = ",".join(reversed((parts.hostname or "").split("."))), parts.path + "?" * bool(parts.query) + parts.query
    except ValueError:  # not a URL; filed under its own text
        host, rest = "", url
    place = quote(f"{host}){rest}", safe="/,)?=&:")[:URL_KEY_CHARS]
    return f"{place} {hashlib.sha1(url.encode('utf-8')).hexdigest()[:16]} {'-' if key is None else quote(key)}"


def record_bytes(url: str | None, key: str | None, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """One WARC record; a revisit if ``refers_to`` names another page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if key is None else quote(key)}>",
            f"WARC-Date: {written}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{quote(refers_to)}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict[str, str | int | None]:
    """Fields of a record; the payload of a response is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (
            len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"record_key": fields["WARC-Record-ID"][10:-1] or None, "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": fields.get("WARC-Refers-To", "")[10:-1] or None}


class Archive(NamedTuple):
    """Folder of the archive files and the table of index blocks."""

    folder: str
    blocks: DataFrame  # first_key, lines (compressed)


def _write_records(pages: DataFrame, folder: str) -> DataFrame:
    """Store every page; returns where each record lies."""
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name, file, at = "", None, 0
        for batch in batches:
            rows = []
            for key, url, payload, refers_to in batch.itertuples(index=False, name=None):
                if file is None or at >= FILE_BYTES:
                    if file:
                        file.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(record_bytes(url, key, bytes(payload), refers_to, written)) + packer.flush()
                file.write(member)
                rows.append((index_key(url, key), name, at, len(member)))
                at += len(member)
            yield pd.DataFrame(rows, columns=["index_key", "file", "at", "size"])
        if file:
            file.close()

    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    return stored(pages.mapInPandas(write, LOCATION), "records")


def _index_blocks(records: DataFrame) -> DataFrame:
    """Sorted index lines in compressed blocks."""
    lines_each = max(BLOCK_LINES, -(-records.count() // MAX_DIRECTORY))

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(lines: list[tuple]) -> pd.DataFrame:
            text = "\n".join("\t".join(map(str, line)) for line in lines)
            return pd.DataFrame({"first_key": [lines[0][0]], "lines": [zlib.compress(text.encode())]})

        waiting: list[tuple] = []
        for batch in batches:
            waiting += batch.itertuples(index=False, name=None)
            while len(waiting) >= lines_each:
                yield block(waiting[:lines_each])
                waiting = waiting[lines_each:]
        if waiting:
            yield block(waiting)

    order = ["index_key", "file", "at"]
    return stored(records.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInPandas(compress, "first_key string, lines binary"), "index")


def write_archive(pages: DataFrame, key: str = "page_id", url_col: str = "url", payload_col: str = "html") -> Archive:
    """Write all pages to new archive files and index them."""
    folder = output_dir(pages.sparkSession, "web-archive", fresh=True)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = stored(rows.groupBy("digest").agg(F.min("key").alias("first")), "payloads")
    refers_to = F.when(F.col("key").isNull() | (F.col("key") != F.col("first")), F.col("first").cast("string"))
    records = _write_records(rows.join(first, "digest").select(
        F.col("key").cast("string"), "url", "payload", refers_to.alias("refers_to")), folder)
    return Archive(folder, _index_blocks(records))


def index_keys(url: Column, key: Column) -> Column:
    """Index key of each capture."""
    @F.pandas_udf("string")
    def keys(urls: pd.Series, page_keys: pd.Series) -> pd.Series:
        return pd.Series([index_key(u, k) for u, k in zip(urls, page_keys)], dtype=object)

    return keys(url, key.cast("string"))


def locate(archive: Archive, wanted: DataFrame) -> DataFrame:
    """Where the records with the ``wanted`` index keys (column index_key) lie."""
    # At most MAX_DIRECTORY entries and one for each partition, of bounded length.
    directory = sorted(r["first_key"] for r in archive.blocks.select("first_key").collect())
    sent = wanted.sparkSession.sparkContext.broadcast(directory)

    @F.pandas_udf("array<string>")
    def block_of(keys: pd.Series) -> pd.Series:
        firsts = sent.value
        # Captures of one key may go on in the next block, which then starts with it.
        return pd.Series([firsts[max(bisect_left(firsts, k) - 1, 0): bisect_right(firsts, k)] for k in keys], dtype=object)

    def search(lookups: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        for packed in blocks["lines"]:
            lines = [line.split("\t") for line in zlib.decompress(packed).decode().split("\n")]
            keys = [line[0] for line in lines]
            for key in lookups["index_key"]:
                found += lines[bisect_left(keys, key): bisect_right(keys, key)]
        return pd.DataFrame(found, columns=["index_key", "file", "at", "size"]).astype({"at": "int64", "size": "int64"})

    placed = wanted.select("index_key").distinct().withColumn("first_key", F.explode(block_of("index_key")))
    return placed.groupBy("first_key").cogroup(archive.blocks.groupBy("first_key")).applyInPandas(search, LOCATION)


def read_records(archive: Archive, places: DataFrame) -> DataFrame:
    """Fields of the records at the given places, read as byte ranges in file order."""
    folder = archive.folder

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for key, wanted, at, size in batch.itertuples(index=False, name=None):
                if wanted != name:
                    if file:
                        file.close()
                    name, file = wanted, store.open_input_file(f"{path}/{wanted}")
                rows.append({"index_key": key, **parse_record(zlib.decompress(file.read_at(size, at), wbits=31))})
            yield pd.DataFrame(rows, columns=["index_key", "record_key", "payload_bytes", "payload_digest",
                                              "record_type", "refers_to"])
        if file:
            file.close()

    return (places.repartitionByRange("file", "at").sortWithinPartitions("file", "at").mapInPandas(
        read, "index_key string, record_key string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to string"))


def read_captures(archive: Archive, wanted: DataFrame) -> DataFrame:
    """The archived records of the ``wanted`` index keys."""
    return read_records(archive, stored(locate(archive, wanted), "places"))
