"""Web archives (WARC 1.1) with a two-level capture index.

Each task writes one archive, a gzip member per record, so that any record can be read by its byte range. Records
whose payload another record has already are revisits without payload. The index sorts captures by their URL with
the host reversed (``com,example)/path``) into compressed blocks; a sparse directory holds each block's first key.
A lookup searches the key ranges of the index files, then one file's directory, and reads single blocks.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.files import create, filesystem, new_file, stored
from presslake.plans.storage import run_dir
from presslake.sources.tables import read_table

BLOCK_LINES = 3000
_PRINTABLE = "".join(map(chr, range(33, 127)))
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query; a null or broken URL is its own text."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else url or ""


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed archive record; with ``refers_to`` a revisit of that record, without payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda x: f"<urn:page:{quote(x, safe='')}>"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
            "WARC-Target-URI": quote(url or "", safe=_PRINTABLE), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": _REVISIT}
        payload = b""
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(5, wbits=31)
    return packer.compress(lines.encode() + http + payload + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """What a compressed record holds; a response's payload is checked against its digest."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    name = lambda x: x and unquote(x.removeprefix("<urn:page:").removesuffix(">"))
    return {"page_id": name(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": name(fields.get("WARC-Refers-To")), "payload": payload}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", date: str | None = None) -> DataFrame:
    """Write a record per row and return where each lies: ``key, page_id, path, offset, length``.

    Of equal payloads, the row with the largest id is the response and the others revisit it. Null payloads are
    empty; rows without id are responses under an empty id; rows repeated with their id are stored alike.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(body_col).cast("binary"), F.lit(b"")).alias("body")).withColumn("digest", F.sha1("body"))
    known = rows.filter("id is not null").select("id", "digest")
    originals = known.groupBy("digest").agg(F.max("id").alias("original"), F.min("id").alias("other")).filter("original != other").drop("other")
    revisits = stored(known.join(originals, "digest").filter("id != original").distinct(), "revisits")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out = new_file(folder, ".warc.gz"), None
        for frame in frames:
            if out is None:
                out = create(path)
            found = []
            for page, url, body, original in frame.itertuples(index=False):
                member = record(page or "", url, bytes(body), original, date)
                found.append((url_key(url), page or "", path, out.tell(), len(member)))
                out.write(member)
            yield pd.DataFrame(found, columns=["key", "page_id", "path", "offset", "length"])
        if out is not None:
            out.close()

    joined = rows.join(revisits, ["id", "digest"], "left").select(F.col("id").cast("string"), "url", "body", F.col("original").cast("string"))
    return stored(joined.mapInPandas(write, "key string, page_id string, path string, offset long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into index files of compressed blocks; returns each file's path and range of keys."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, directory, lines, last = new_file(folder, ".idx"), None, [], [], ""

        def put(block: list) -> None:
            packed = zlib.compress("\n".join(map(json.dumps, block)).encode())
            directory.append((block[0][0], out.tell(), len(packed)))
            out.write(packed)

        for frame in frames:
            if out is None:
                out = create(path)
            lines += frame.values.tolist()
            while len(lines) >= BLOCK_LINES:
                put(lines[:BLOCK_LINES])
                last, lines = lines[BLOCK_LINES - 1][0], lines[BLOCK_LINES:]
        if out is not None:
            if lines:
                put(lines)
                last = lines[-1][0]
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "little"))
            out.close()
            yield pd.DataFrame([(TaskContext.get().partitionId(), path, directory[0][0], last)], columns=["part", "path", "low", "high"])

    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["key", "page_id", "path", "offset", "length"]
    # By key and id, so that captures of one URL, however many, may lie in several files.
    ordered = captures.select(*columns).repartitionByRange(n, "key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInPandas(write, "part int, path string, low string, high string"), "capture-index")


class IndexFile:
    """One index file: its directory in memory, its blocks read when they are asked for."""

    def __init__(self, path: str) -> None:
        store, name = filesystem(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.directory = json.loads(zlib.decompress(self.file.read_at(length, size - 8 - length)))
        self.first = [x[0] for x in self.directory]
        self.at, self.block = -1, []

    def find(self, key: str) -> Iterator[list]:
        """All captures of ``key``: from the last block that begins before it on."""
        for at in range(max(bisect.bisect_left(self.first, key) - 1, 0), bisect.bisect_right(self.first, key)):
            if at != self.at:
                _, offset, length = self.directory[at]
                self.at, self.block = at, [json.loads(x) for x in zlib.decompress(self.file.read_at(length, offset)).decode().split("\n")]
            low = bisect.bisect_left(self.block, [key])
            while low < len(self.block) and self.block[low][0] == key:
                yield self.block[low]
                low += 1


def find_captures(index: DataFrame, urls: DataFrame) -> DataFrame:
    """Captures of the URLs in the first column of ``urls``: ``key, page_id, path, offset, length``."""
    files = sorted((tuple(x) for x in index.select("part", "path", "low", "high").collect()))  # one row per index file
    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        highs = [x[3] for x in files]
        for frame in frames:
            found = []
            for key in map(url_key, frame.iloc[:, 0]):
                at = bisect.bisect_left(highs, key)
                while at < len(files) and files[at][2] <= key:
                    found.append((at, key))
                    at += 1
            yield pd.DataFrame(found, columns=["file", "key"]).astype({"file": "int32", "key": object})

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, index_file = -1, None
        for frame in frames:
            found = []
            for file, key in frame.itertuples(index=False):
                if file != at:
                    at, index_file = file, IndexFile(files[file][1])
                found += index_file.find(key)
            yield pd.DataFrame(found, columns=["key", "page_id", "path", "offset", "length"])

    placed = urls.distinct().mapInPandas(place, "file int, key string").distinct().repartitionByRange(n, "file", "key").sortWithinPartitions("file", "key")
    return placed.mapInPandas(look, "key string, page_id string, path string, offset long, length long")


def read_captures(captures: DataFrame) -> DataFrame:
    """The records at the given places, payloads included; neighbours in an archive are read by the same task."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for frame in frames:
            for at in range(0, len(frame), 500):
                found = []
                for name, offset, length in frame.iloc[at:at + 500].itertuples(index=False):
                    if name != path:
                        store, local = filesystem(name)
                        path, file = name, store.open_input_file(local)
                    found.append(parse_record(file.read_at(length, offset)))
                yield pd.DataFrame(found)

    near = captures.select("path", "offset", "length").repartition("path", F.floor(F.col("offset") / (8 << 20))).sortWithinPartitions("path", "offset")
    return near.mapInPandas(read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look every URL up in the capture index, and list the records read back; a null id stays null."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    folder = run_dir(spark, "archives")
    index = write_index(write_archives(pages, folder), folder)
    kind = pages.schema["page_id"].dataType
    return read_captures(find_captures(index, pages.select("url"))).select(
        F.nullif("page_id", F.lit("")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))
