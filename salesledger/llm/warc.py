"""Writes pages to WARC archives and reads archives back, past damaged places.

The reader checks every record: its version line, its headers, its length, the
blank lines behind it and its payload's digest.  Where a check fails it looks
for the next gzip member or version line that begins a sound record, goes on
from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.texts import brief_shuffles, staged

END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BEGIN = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")

#: A SHA-1 digest as this module writes it.
_SHA1 = re.compile("[A-Z2-7]{32}")

#: Bytes that are unpacked at a time, so that a member costs no more than its own length.
BLOCK = 1 << 16

#: Pages are archived in so many portions, so that only one portion's shuffle files are on disk beside the archives.
PORTIONS = 4

#: Archives hold one row of a task each, which Spark limits to two gigabytes.
LONGEST = 1 << 30


@dataclass
class Record:
    """A record, or a gap where ``problem`` is set.  ``start`` and ``end`` are places in the file."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str = ""


def _headers(raw: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def agrees(stated: str, payload: bytes) -> bool:
    """Whether a payload has the digest that its record states, written in hexadecimal, base32 or base64.

    Without a name in front it is SHA-1.  Digests of unknown kinds can't be checked and count as right.
    """
    name, _, value = stated.rpartition(":")
    name = name.lower().replace("-", "") or "sha1"
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    found = hashlib.new(name, payload).digest()
    value = value.rstrip("=")
    base32, base64_ = (code(found).decode().rstrip("=") for code in (base64.b32encode, base64.b64encode))
    return value.upper() == base32 or value.lower() == found.hex() or value == base64_


def _plain_record(data: bytes, at: int) -> Record:
    """The record that begins at a version line, or a ValueError that says what is wrong with it."""
    head_end = data.find(END.encode(), at)
    if head_end < 0:
        raise ValueError("headers do not end")
    headers = _headers(data[data.index(b"\r\n", at) + 2 : head_end])
    if not headers.get("content-length", "").isdecimal() or not headers.get("warc-type"):
        raise ValueError("no type or length")
    begin = head_end + 4
    end = begin + int(headers["content-length"])
    if data[end : end + 4] != END.encode():
        raise ValueError("length does not lead to the record's end")
    http, payload = {}, data[begin:end]
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(END.encode())
        http = _headers(head.partition(b"\r\n")[2])
    stated = headers.get("warc-payload-digest", "")
    if stated and headers["warc-type"] != "revisit" and not agrees(stated, payload):
        raise ValueError("payload does not match its digest")
    return Record(at, end + 4, headers, http, payload)


def _record(data: bytes, at: int) -> list[Record]:
    """The sound records of the member or plain record at a place."""
    if data[at : at + 3] != b"\x1f\x8b\x08":
        if not _BEGIN.match(data, at):
            raise ValueError("no version line")
        return [_plain_record(data, at)]
    unzip, parts, end = zlib.decompressobj(31), [], at
    while not unzip.eof:
        if end >= len(data):
            raise ValueError("gzip member does not end")
        try:
            parts.append(unzip.decompress(data[end : end + BLOCK]))
        except zlib.error as e:
            raise ValueError("damaged gzip member") from e
        end = min(end + BLOCK, len(data))
    end -= len(unzip.unused_data)
    found = list(read_records(b"".join(parts)))
    if not any(not r.problem for r in found):
        raise ValueError("no sound record in gzip member")
    for r in found:
        r.start, r.end = at, end
    return found


def read_records(data: bytes) -> Iterator[Record]:
    """All sound records of an archive in order, and the gaps between them."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            found = _record(data, at)
        except ValueError as e:
            if gap is None:
                gap, problem = at, str(e)
            following = _BEGIN.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Record(gap, at, problem=problem)
            gap = None
        yield from found
        at = found[-1].end
    if gap is not None:
        yield Record(gap, at, problem=problem)


READ = (
    "path string, start long, end long, problem string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, and every gap with what was wrong there (``problem``).

    Plain archives and gzip members both work.  One task reads a file as a
    whole, so files should be at most a few hundred megabytes.  Payloads are
    checked by the digest that their record states (see :func:`agrees`);
    ``payload_digest`` is their SHA-1.  The length and digest of a revisit record
    are those of the payload it stands for.  With
    ``payloads`` off, the payloads are checked but not returned.  An archive
    without a sound record gives one gap; an empty one gives nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for r in read_records(data.as_py()):
                    revisit = r.headers.get("warc-type") == "revisit"
                    length = int(r.http.get("content-length", 0)) if revisit else len(r.payload)
                    stated = r.headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    stated = stated if revisit or _SHA1.fullmatch(stated) else ""
                    row = (r.headers.get("warc-type"), r.headers.get("warc-record-id"), r.headers.get("warc-target-uri"),
                           r.headers.get("warc-refers-to"), length, stated or digest(r.payload), r.payload if payloads else None)
                    rows.append((name.as_py(), r.start, r.end, r.problem or None, *(row if not r.problem else [None] * 7)))
                    if len(rows) == 1000:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("path", "content").mapInArrow(run, READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [c.split() for c in READ.split(", ")]
    columns = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def _base32(hexadecimal: pd.Series) -> pd.Series:
    return hexadecimal.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())


def _page(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = 0, file_bytes: int = 64 << 20, captured_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to new, uncompressed archives under ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id is written in full and the others refer to it.  A record
    holds an HTTP response whose payload is the html in UTF-8; one that refers
    to another holds the response's headers only.  Archives are about
    ``file_bytes`` long, as far as an average page tells, and never over a gigabyte
    unless a single page is.

    A null html is empty, and a null url is replaced by the page's own id.
    Repeated rows give repeated records; an empty table gives no records.
    The pages are read several times, so they should come from a stored table.
    """
    base32 = F.pandas_udf(_base32, "string")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    groups = rows.groupBy("sha1").agg(F.max("page_id").alias("full"), F.count("*").alias("n"), F.first(F.octet_length("html")).alias("bytes"))
    groups = staged(groups, "archives")
    size, largest = groups.agg(F.sum(F.col("bytes") * F.col("n")) / F.sum("n"), F.max("bytes")).first()
    copied = groups.where((F.col("n") > 1) & (F.col("bytes") >= min_bytes)).select(F.col("sha1").alias("same"), "full")
    both = rows.join(copied, F.col("sha1") == F.col("same"), "left")

    revisit = F.coalesce(F.col("full") != F.col("page_id"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null where the value is
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _page(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", url),
        line("WARC-Refers-To", F.when(revisit, _page(F.col("full")))),
        line("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32("sha1"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    # A record ends in two line breaks, which the text writer puts behind each row.
    record = F.concat(headers, F.lit(END), block).alias("value")
    head = 1000  # bytes of headers, about
    at_once = max(1, int(min(file_bytes // ((size or 0) + head), LONGEST // ((largest or 0) + head))))
    with brief_shuffles(pages.sparkSession):
        for i in range(PORTIONS):
            portion = both.where(F.pmod(F.xxhash64("page_id"), F.lit(PORTIONS)) == i).select(record)
            portion.write.option("lineSep", END).option("maxRecordsPerFile", at_once).text(f"{path}/{i}")


def page_records(archives: DataFrame) -> DataFrame:
    """Per page record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` (a page id)."""
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return archives.where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
