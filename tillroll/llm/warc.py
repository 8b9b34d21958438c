"""WARC archives of web pages: writing them, and reading damaged ones as far as they hold."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.sources.storage import new_run_dir
from tillroll.sources.tables import read_table

VERSION = "WARC/1.1"
END = "\r\n\r\n"

#: Archives are cut at about this size: a reader holds one archive at a time.
ARCHIVE_BYTES = 32 << 20

#: What every record has besides its payload, roughly.
HEADER_BYTES = 700

#: The record of page 17 is named <urn:page:17>.
RECORD_NAME = "urn:page:"

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END

#: Where a record or a gzip member (with or without a name or comment) can begin.
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08[\x00-\x1f]")

#: A gzip member is unpacked in steps of this size.
STEP_BYTES = 1 << 20


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it."""
    digits = F.sha1(content)

    def part(first: int, length: int) -> Column:
        # Base 32 in Spark has the digits 0 to V.
        return F.lpad(F.conv(F.substring(digits, first, length), 16, 32), length * 4 // 5, "0")

    return F.translate(
        F.concat(part(1, 15), part(16, 15), part(31, 10)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record for each row of ``pages (page_id, url, html)`` to files in the new ``folder``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the largest
    page_id is a response and the others revisit it; without a page_id, and in repeated rows of
    the response itself, a page is a response. A NULL html is an empty payload; a NULL or empty
    url gives no target. Spark's text writer writes the bytes as they are, and the blank lines
    that end a record are its line separator. The files are plain, uncompressed WARC.
    """
    html = F.coalesce("html", F.lit(""))
    found = pages.select(
        "page_id",
        # White space and control characters would break the header.
        F.nullif(F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20"), F.lit("")).alias("url"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("bytes"),
        base32_sha1(html).alias("digest"),
    )
    # Stored, so that Spark knows how few there are and leaves the pages where they are.
    repeated = stored(
        found.where(F.col("bytes") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("count"))
        .where("count > 1 and original is not null")
        .select("digest", "original"),
        "repeated",
    )
    mean = found.select(F.avg("bytes")).first()[0] or 0
    records = found.join(repeated, "digest", "left")
    revisit = (F.col("original") != F.col("page_id")) & (F.col("bytes") >= least_revisit_bytes)
    records = records.withColumn("revisit", F.coalesce(revisit, F.lit(False)))
    block = F.concat(F.lit(HTTP_HEADER), F.when(F.col("revisit"), "").otherwise(F.col("html")))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    header = F.concat_ws(
        "\r\n",
        F.lit(VERSION),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_NAME}"), F.coalesce(F.col("page_id").cast("string"), F.uuid()), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit(f"<{RECORD_NAME}"), F.col("original"), F.lit(">")))),
        F.when(F.col("revisit"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        # An extension field: a revisit holds no payload that could be measured.
        line("Payload-Length", F.col("bytes")),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("block")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length("block")),
    )
    (
        records.withColumn("block", block)
        .select(F.concat(header, F.lit(END), F.col("block")).alias("value"))
        .write.option("lineSep", END)
        .option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + HEADER_BYTES))))
        .text(folder)
    )


@dataclass
class Piece:
    """A whole record of an archive, or a stretch of bytes (``problem``) that holds none."""

    start: int
    end: int
    problem: str | None = None
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def _record(data: bytes, at: int) -> Piece:
    """The record that begins at ``at``, checked; ValueError says what is wrong."""
    head = data.find(END.encode(), at)
    if head < 0:
        raise ValueError("unfinished header")
    fields = {}
    for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("header line without a name")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length")
    first = head + len(END)
    end = first + int(fields["content-length"])
    closed = data[end : end + len(END)] == END.encode()
    if end > len(data) or not (closed or end == len(data)):
        raise ValueError("length does not fit")
    block = data[first:end]
    kind, _, expected = fields.get("warc-block-digest", "").partition(":")
    if kind.lower() == "sha1" and expected.upper() != base64.b32encode(hashlib.sha1(block).digest()).decode():
        raise ValueError("digest does not fit")
    return Piece(at, min(end + len(END), len(data)), None, fields, block)


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that begins at ``at``, and its end; zlib checks its sum."""
    unpack, parts, place = zlib.decompressobj(wbits=31), [], at
    try:
        while not unpack.eof:
            if place >= len(data):
                raise ValueError("unfinished member")
            parts.append(unpack.decompress(data[place : place + STEP_BYTES]))
            place = min(place + STEP_BYTES, len(data))
    except zlib.error as error:
        raise ValueError("damaged member") from error
    return b"".join(parts), place - len(unpack.unused_data)


def read_archive(data: bytes) -> Iterator[Piece]:
    """Every whole record of an archive, plain or compressed by member, in order, and the gaps between.

    Where a check fails, the search goes on behind the failed start for the next version line or
    gzip member at which a valid record begins. Everything skipped is one gap with the first
    problem found. A record inside a damaged one is recovered, too. Offsets are those in the file;
    records of one member share its offsets.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        start = START.search(data, at)
        found: list[Piece] = []
        if start and (start.start() == at or gap is not None):
            at = start.start()
            try:
                if data[at] == 0x1F:
                    content, end = _member(data, at)
                    inner = list(read_archive(content))
                    if not any(p.problem is None for p in inner):
                        raise ValueError("member without a record")
                    found = [Piece(at, end, p.problem, p.fields, p.block) for p in inner]
                else:
                    found = [_record(data, at)]
            except ValueError as error:
                gap, problem = (at, str(error)) if gap is None else (gap, problem)
                at += 1
                continue
        elif start:
            gap, problem = at, "no record"
            continue
        else:
            gap, problem = (at, "no record") if gap is None else (gap, problem)
            break
        if gap is not None:
            yield Piece(gap, at, problem)
            gap = None
        yield from found
        at = found[-1].end
    if gap is not None:
        yield Piece(gap, len(data), problem)


def read_archives(spark: SparkSession, folder: str, blocks: bool = True) -> DataFrame:
    """All records and quarantined gaps of the archives in ``folder``.

    ``archive``, ``start`` and ``end`` say where. A record has its ``fields`` (names in lower
    case), its ``payload_bytes`` and ``payload_digest`` as measured (as stated, for a revisit) and
    its ``block`` unless ``blocks`` is false; a gap has a ``problem`` instead. Each archive is
    read whole by one task, so it has to fit its memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for piece in read_archive(content.as_py()):
                    rows.append(_row(archive.as_py(), piece, blocks))
                    size += len(piece.block) if blocks else 0
                    if size > STEP_BYTES or len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, ROW)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, ROW)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    return files.mapInArrow(
        read,
        "archive string, start long, end long, problem string, fields map<string, string>, payload_bytes long, payload_digest string, block binary",
    )


ROW = pa.schema(
    [
        ("archive", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("problem", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("block", pa.binary()),
    ]
)


def _row(archive: str, piece: Piece, blocks: bool) -> dict:
    row = {"archive": archive, "start": piece.start, "end": piece.end, "problem": piece.problem}
    if piece.problem is not None:
        return row
    if piece.fields.get("warc-type") == "revisit":
        stated = piece.fields.get("payload-length", "")
        size = int(stated) if stated.isdecimal() else None
        digest = piece.fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        is_http = piece.fields.get("content-type", "").startswith("application/http")
        payload = piece.block.partition(END.encode())[2] if is_http else piece.block
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    own = {"fields": list(piece.fields.items()), "payload_bytes": size, "payload_digest": digest}
    return row | own | {"block": piece.block if blocks else None}


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives and report each as the archives give it back."""
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(read_table(spark, tables_dir, "pages"), folder)

    def page(name: str) -> Column:
        return F.regexp_extract(F.col("fields")[name], f"^<{RECORD_NAME}(-?[0-9]+)>$", 1).try_cast("long")

    return read_archives(spark, folder, blocks=False).where("problem is null").select(
        page("warc-record-id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("fields")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
