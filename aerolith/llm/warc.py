"""WARC archives as seekable Zstandard bundles.

Records are grouped into independently compressed frames. A bundle ends with
a seek table that lists the frames' sizes, in a skippable frame that ordinary
Zstandard readers pass over. Next to each bundle stands where its records
begin: frame number, offset within the frame, length. One record can so be
read by decompressing one frame.

Bundles are rows of a table with the archive's bytes in ``data``, so they are
committed as any table is and lie in any store that Spark writes to.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 8 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
BUNDLE = ("bundle string, data binary, "
          "records array<struct<record_id: string, frame: int, start: long, length: long>>")
RECORD = ("record_id string, record_type string, url string, payload_digest string, "
          "payload_bytes long, refers_to string, payload binary")
CRLF = b"\r\n"


def find_revisits(pages: DataFrame, page_id: str, payload: str, least_bytes: int) -> DataFrame:
    """Adds ``_row``, ``_sha1`` and ``_first`` (the id and row of the record
    with the same payload that this one revisits, or null).

    Only digests are grouped; a payload shared by a third of all pages is
    counted before it is shuffled. ``_row`` numbers the rows by their place in
    the input, which must be a table read from storage.
    """
    body = F.coalesce(F.encode(F.col(payload), "utf-8"), F.lit(b""))
    rows = pages.withColumn("_row", F.monotonically_increasing_id())
    digests = rows.select("_row", F.col(page_id).alias("page"), F.sha1(body).alias("sha1"),
                          F.octet_length(body).alias("size")).filter(F.col("size") >= least_bytes)
    # Nulls come last among the ids, and the input's order decides between equal ids.
    order = F.struct(F.col("page").isNull().alias("none"), F.col("page").alias("page"), F.col("_row").alias("row"))
    first = (digests.groupBy("sha1").agg(F.min(order).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("sha1", "first"))
    revisits = (digests.join(first, "sha1").filter("_row != first.row")
                .select("_row", F.struct("first.page", "first.row").alias("_first")))
    return (rows.join(revisits.hint("shuffle_hash"), "_row", "left"))


def record_name(page: object, row: int) -> str:
    return f"urn:page:{'' if page is None else page}:{row}"


def one_line(value: object) -> str:
    """Header values take no line breaks."""
    return re.sub(r"[\r\n]+", " ", value) if isinstance(value, str) else ""


def make_record(name: str, url: object, body: bytes, digest: str, first: str | None, date: str) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(body))
    block = http if first else http + body
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {one_line(url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if first:
        head += [f"WARC-Refers-To: <{first}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return CRLF.join(x.encode() for x in head) + block + CRLF + CRLF


class BundleWriter:
    """Collects records into frames and frames into one bundle."""

    def __init__(self) -> None:
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.clear()

    def clear(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.records: list[dict] = []
        self.open: list[bytes] = []
        self.filled = self.packed = 0

    def add(self, name: str, record: bytes) -> None:
        self.records.append({"record_id": name, "frame": len(self.frames), "start": self.filled,
                             "length": len(record)})
        self.open.append(record)
        self.filled += len(record)
        if self.filled >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            frame = self.packer.compress(b"".join(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.filled))
            self.packed += len(frame)
            self.open, self.filled = [], 0

    def finish(self) -> tuple[bytes, list[dict]]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        out = b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(table)) + table, self.records
        self.clear()
        return out


def write_bundles(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record for each page, in bundles of about ``BUNDLE_BYTES``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest id (the first in the input among equal ids) becomes a
    response and the others revisits without a body. A null payload is an
    empty one, a null URL an empty header, a null id sorts last. Other columns
    are left out. An empty table gives no bundle.
    """
    rows = find_revisits(pages, page_id, payload, least_revisit_bytes).select(
        F.col("_row"), F.col(page_id).cast("string").alias("page"), F.col(url).alias("url"),
        F.encode(F.col(payload), "utf-8").alias("body"),
        F.col("_first.page").cast("string").alias("first_page"), F.col("_first.row").alias("first_row"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib
        writer, name = BundleWriter(), ""

        def bundle() -> pd.DataFrame:
            data, records = writer.finish()
            return pd.DataFrame({"bundle": [records[0]["record_id"]], "data": [data], "records": [records]})

        for batch in batches:
            for row, page, link, body, first_page, first_row in batch.itertuples(index=False, name=None):
                body = body or b""
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                name = record_name(page, row)
                first = None if pd.isna(first_row) else record_name(first_page, int(first_row))
                writer.add(name, make_record(name, link, body, digest, first, date))
                if writer.packed >= BUNDLE_BYTES:
                    yield bundle()
        if writer.records:
            yield bundle()
    return rows.mapInPandas(pack, BUNDLE)


def seek_table(data: bytes) -> list[tuple[int, int, int]]:
    """Start, compressed and plain size of each frame, from the bundle's end."""
    frames, flags, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    step = 12 if flags & 0x80 else 8
    at, out = 0, []
    for i in range(frames):
        packed, plain = struct.unpack_from("<II", data, len(data) - 9 - step * (frames - i))
        out.append((at, packed, plain))
        at += packed
    return out


def parse_record(record: bytes) -> tuple:
    head, _, rest = record.partition(CRLF + CRLF)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, body = block.partition(CRLF + CRLF)
    size = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    first = fields.get("WARC-Refers-To")
    return (fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], fields["WARC-Target-URI"],
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, first and first.strip("<>"),
            None if first else body)


def read_records(bundles: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The records of the bundles: all, or those whose ``record_id`` is in
    ``wanted``. Only frames that hold one of them are decompressed."""
    places = bundles.select("bundle", F.explode("records").alias("r"))
    if wanted is not None:
        places = places.join(wanted.select(F.col("record_id").alias("_id")).distinct(),
                             F.col("r.record_id") == F.col("_id"), "left_semi")
        chosen = places.groupBy("bundle").agg(F.collect_list("r").alias("records"))
        bundles = bundles.drop("records").join(chosen, "bundle")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            for data, records in zip(batch["data"], batch["records"], strict=True):
                frames, by_frame = seek_table(data), {}
                for r in records:
                    by_frame.setdefault(r["frame"], []).append((r["start"], r["length"]))
                for number, spots in sorted(by_frame.items()):
                    at, packed, plain = frames[number]
                    content = opener.decompress(data[at:at + packed], max_output_size=plain)
                    yield pd.DataFrame([parse_record(content[a:a + n]) for a, n in sorted(spots)],
                                       columns=[x.split()[0] for x in RECORD.split(", ")])
    return bundles.select("data", "records").mapInPandas(unpack, RECORD)
