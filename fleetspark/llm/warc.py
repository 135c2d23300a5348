"""Write pages to WARC archives, and find and read single captures through a two-level index.

Each task writes one archive, a gzip member per record. The index lists all captures sorted by their URL with the host
reversed, in compressed blocks; each index file ends with a directory of the first entry of its blocks. A lookup
searches the first entries of the index files, then one file's directory, then one block, and reads just the bytes of
the record. Only the first entries of the index files, one per task that wrote them, are held in memory everywhere.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import materialize, read_table
from fleetspark.runtime import fresh_folder

# A payload shorter than this is stored each time it occurs.
MIN_REVISIT_BYTES = 100
BLOCK_ENTRIES = 2000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::\d*)?([^#]*)", re.IGNORECASE)

CAPTURE = "url_key string, page_id long, archive string, position long, length long"


def url_key(url: str | None) -> str:
    """``https://www.example.com/a?b`` -> ``com,example,www)/a?b``, so that a domain's captures are neighbours."""
    parts = URL_PARTS.match(url or "")
    if not parts:
        return url or ""
    return ",".join(reversed(parts[1].lower().split("."))) + ")" + (parts[2] or "/")


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit names the record that holds its payload instead of repeating it."""
    revisit = refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = [f"WARC/1.1\r\nWARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}", f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"X-Payload-Length: {len(payload)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a compressed record and its payload."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[len(HTTP_HEAD):int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html, digest, refers_to) to archives below ``folder``.

    One row per record: url_key, page_id, archive, position, length. A task that runs again writes a new archive, and
    only the archives that the rows name are ever read.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, position = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, page, digest, refers_to in zip(*batch.columns):
                    page_id, url = page_id.as_py(), url.as_py()
                    record = make_record(page_id, url, (page.as_py() or "").encode(), digest.as_py(), refers_to.as_py(), date)
                    out.write(record)
                    rows.append({"url_key": url_key(url), "page_id": page_id, "archive": name, "position": position, "length": len(record)})
                    position += len(record)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, CAPTURES)
    return pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, CAPTURE)


CAPTURES = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()),
                      ("position", pa.int64()), ("length", pa.int64())])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into index files below ``folder``. One row per file: its name and its first entry."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, directory, waiting, at = f"{uuid.uuid4().hex}.idx", [], [], 0

        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            def write_block(entries: list) -> None:
                nonlocal at
                block = gzip.compress(json.dumps(entries).encode(), 6, mtime=0)
                directory.append([entries[0][:2], at, len(block)])
                at += len(block)
                out.write(block)

            for batch in batches:
                waiting += [list(row) for row in zip(*(c.to_pylist() for c in batch.columns))]
                while len(waiting) >= BLOCK_ENTRIES:
                    write_block(waiting[:BLOCK_ENTRIES])
                    del waiting[:BLOCK_ENTRIES]
            if waiting:
                write_block(waiting)
            tail = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(tail + len(tail).to_bytes(8, "big"))
        if directory:
            key, page_id = directory[0][0]
            yield pa.RecordBatch.from_pydict({"file": [name], "url_key": [key], "page_id": pa.array([page_id], pa.int64())})

    entries = captures.where("page_id IS NOT NULL").repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return entries.select("url_key", "page_id", "archive", "position", "length").mapInArrow(write, "file string, url_key string, page_id long")


class IndexFile:
    """One index file, read a block at a time."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        end = self.file.size() - 8
        size = int.from_bytes(self.file.read_at(8, end), "big")
        self.directory = json.loads(gzip.decompress(self.file.read_at(size, end - size)))
        self.firsts = [tuple(first) for first, _, _ in self.directory]
        self.held, self.entries, self.keys = -1, [], []

    def find(self, key: tuple[str, int]) -> list[list]:
        """All entries with this key. They may begin in one block and go on in the next ones."""
        found, block = [], max(0, bisect_right(self.firsts, (*key[:1], key[1] - 1)) - 1)
        while block < len(self.directory) and self.firsts[block] <= key:
            if block != self.held:
                _, at, size = self.directory[block]
                self.entries, self.held = json.loads(gzip.decompress(self.file.read_at(size, at))), block
                self.keys = [tuple(e[:2]) for e in self.entries]
            end = bisect_right(self.keys, key)
            start = end
            while start and self.keys[start - 1] == key:
                start -= 1
            found += self.entries[start:end]
            block += 1
        return found


def tasks(table: DataFrame) -> int:
    """How many tasks read records. Given as a number, as Spark would merge tasks by the size of the places, not of the records."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_captures(index: DataFrame, folder: str, requests: DataFrame) -> DataFrame:
    """Where the captures of the requested pages (url, page_id) lie: url_key, page_id, archive, position, length."""
    spark = index.sparkSession
    files = sorted((r.url_key, r.page_id, r.file) for r in index.collect())
    held = spark.sparkContext.broadcast(([f[:2] for f in files], [f[2] for f in files]))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, names = held.value
        for batch in batches:
            rows = []
            for url, page_id in zip(*(c.to_pylist() for c in batch.columns)):
                key = (url_key(url), page_id)
                last = bisect_right(firsts, key) - 1
                first = max(0, bisect_right(firsts, (key[0], page_id - 1)) - 1)
                rows += [{"file": names[i], "url_key": key[0], "page_id": page_id} for i in range(first, last + 1)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        now, opened = None, None
        for batch in batches:
            rows = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row == now:
                    continue  # asked for twice
                if now is None or row[0] != now[0]:
                    opened = IndexFile(store, f"{path}/{row[0]}")
                now = row
                rows += [dict(zip(CAPTURES.names, entry)) for entry in opened.find(row[1:])]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, CAPTURES)

    routed = requests.where("page_id IS NOT NULL").select("url", "page_id").mapInArrow(route, "file string, url_key string, page_id long")
    return routed.repartition(tasks(requests), "file").sortWithinPartitions("file", "url_key", "page_id").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read captures back: page_id, record_type, refers_to, payload (NULL for a revisit), payload_bytes, payload_digest.

    Each task reads the byte ranges of an archive in order. The digest of a payload is computed from its bytes.
    """
    names = ["page_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for archive_name, position, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive_name != name:
                    name, archive = archive_name, store.open_input_file(f"{path}/{archive_name}")
                headers, payload = parse_record(archive.read_at(length, position))
                number = headers["WARC-Record-ID"][10:-1]
                page_id = None if number == "None" else int(number)
                if headers["WARC-Type"] == "revisit":
                    rows.append((page_id, "revisit", int(headers["WARC-Refers-To"][10:-1]), None,
                                 int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"][7:]))
                else:
                    rows.append((page_id, "response", None, payload, len(payload), hashlib.sha256(payload).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    places = captures.select("archive", "position", "length").repartition(tasks(captures), "archive").sortWithinPartitions("archive", "position")
    return places.mapInArrow(read, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def archive_pages(pages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write pages (page_id, url, html) to archives and index them; returns the captures and the index.

    Of pages with equal payloads of at least 100 bytes the smallest page_id is a response and the others revisit it. A
    NULL page has an empty payload, a NULL URL an empty key. Repeated rows are archived each time; rows without a
    page_id are archived but not indexed. Other columns are ignored.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), F.sha2(body.cast("binary"), 256).alias("digest"))
    shared = materialize(pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("shared"))
                         .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"), "shared-payloads")
    first = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    decided = pages.join(shared, F.col("digest") == F.col("shared"), "left").withColumn("refers_to", first)
    captures = materialize(write_archives(decided, folder), "captures")
    return captures, materialize(write_index(captures, folder), "index")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole pages table, look every page with a page_id up by its URL and read all pages back.

    One row per page: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    pages, archives = read_table(spark, folder, "pages"), fresh_folder(spark, "archives")
    captures, index = archive_pages(pages, archives)
    # Pages without a page_id can't be looked up.
    found = find_captures(index, archives, pages).unionAll(captures.where("page_id IS NULL"))
    return read_records(found, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
