"""Web pages as WARC records in ZIP-packaged archives, read back by range.

An archive is a ZIP file of stored members: ``archive/data.warc.gz`` with one
gzip member per record, and ``indexes/index.tsv`` with a line (offset, length)
per record. The reader parses the ZIP's central directory, or its ZIP64 one,
finds both members and reads each record by its range; nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.store import Scratch

DATA, INDEX = "archive/data.warc.gz", "indexes/index.tsv"
LEAST_REVISIT_BYTES = 100
# Records a reading task takes; their ranges lie side by side, so it reads them in one go.
READ_RECORDS = 2_000
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_file(path: str, write: bool = False):
    """A file on any store that Arrow reaches: local, HDFS or an object store."""
    from pyarrow import fs
    store, name = fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    if write:
        store.create_dir(name.rpartition("/")[0])
    return store.open_output_stream(name) if write else store.open_input_file(name)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit holds the page's HTTP headers without its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    named = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition of ``pages`` (page_id, url, html, digest, refers_to) below ``folder``.

    Returns path and records of each archive. A repeated task writes a new
    file; only those of the returned rows count.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, index, at = f"{folder}/{uuid.uuid4().hex}.zip", [], 0
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        with open_file(path, write=True) as file, zipfile.ZipFile(file, "w") as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for batch in (b for group in ([first], batches) for b in group):
                    for page_id, url, html, digest, refers_to in batch.itertuples(index=False):
                        whole = lambda x: None if pd.isna(x) else int(x)
                        record = gzip.compress(_record(whole(page_id), url, (html or "").encode(), digest,
                                                       whole(refers_to)), 4, mtime=0)
                        data.write(record)
                        index.append(f"{at}\t{len(record)}\n")
                        at += len(record)
            archive.writestr(INDEX, "".join(index))
        yield pd.DataFrame({"path": [path], "records": [len(index)]})

    return pages.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(
        write, "path string, records long")


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes begin in an open ZIP file, and how many there are.

    Reads the end record, the ZIP64 end record where there is one, and the
    central directory. Compressed members are left out: their bytes can't be
    read by range.
    """
    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    size = file.size() if hasattr(file, "size") else file.seek(0, io.SEEK_END)
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20))[:4] == b"PK\x06\x07":
        length, start = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", found, 8)[0], 56), 40)
    directory, at, members = read(start, length), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, place = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while place < len(extra):  # 64-bit values stand in for those that are all ones, in this order
            kind, field_size = struct.unpack_from("<HH", extra, place)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{field_size // 8}Q", extra, place + 4))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                header = next(large) if header == 0xFFFFFFFF else header
            place += 4 + field_size
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", read(header, 30), 26)
            members[name] = (header + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def record_ranges(archives: DataFrame) -> DataFrame:
    """Runs of neighbouring records of every archive in ``archives`` (path): path, start, lengths."""
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            with open_file(path) as file:
                members = stored_members(file)
                start, size = members[INDEX]
                file.seek(start)
                lines = [tuple(map(int, line.split(b"\t"))) for line in file.read(size).splitlines()]
            runs = [lines[i:i + READ_RECORDS] for i in range(0, len(lines), READ_RECORDS)]
            yield pd.DataFrame({"path": path, "start": [members[DATA][0] + r[0][0] for r in runs],
                                "lengths": [[n for _, n in r] for r in runs]})

    return archives.select("path").mapInPandas(locate, "path string, start long, lengths array<long>")


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in ``archives`` (path), with its payload checked against its digest."""
    def number(text: str | None) -> int | None:
        digits = (text or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start, lengths in (row for b in batches for row in b.itertuples(index=False)):
            rows = []
            with open_file(path) as file:
                file.seek(start)
                for length in lengths:
                    warc, http, payload = parse_record(gzip.decompress(file.read(int(length))))
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload of {warc['WARC-Record-ID']} in {path}")
                    rows.append((number(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest,
                                 warc["WARC-Type"], number(warc.get("WARC-Refers-To"))))
            frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                                "refers_to"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return record_ranges(archives).mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame, spark: SparkSession) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives and read all records back.

    Of rows with equal payloads of at least LEAST_REVISIT_BYTES bytes, the one
    with the smallest page_id becomes a response and the others revisit it;
    rows that share that page_id are responses too, and so are all rows of a
    payload that only null page_ids have. A null html is an empty payload.
    Other columns are ignored.
    """
    scratch = Scratch(spark, "web-archive")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html").withColumn(
        "digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    repeated = (rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("rows")).where("rows > 1"))
    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    archives = scratch.keep(write_archives(
        rows.join(repeated, "digest", "left").withColumn("refers_to", revisit), scratch.path("archives")), "written")
    return read_archives(archives)


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole pages table and report each page's record as read back."""
    return archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), spark)
