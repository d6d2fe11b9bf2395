"""Web archives (WARC, one gzip member per record) written and read in parallel.

Writing stores a payload once: later records with the same payload only refer to the
first. Reading splits files into byte ranges. A task looks for gzip magic in its range,
takes a place for a record if a WARC header can be decoded there, and owns the records
that start inside its range, also when they end beyond it.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .columns import quoted

MAGIC = b"\x1f\x8b\x08"
#: A gzip member without content. Its last byte is zero, which every written row has to end with.
EMPTY_MEMBER = zlib.compressobj(9, zlib.DEFLATED, 31).flush()
RANGE_BYTES = 16_000_000
#: Bytes of a candidate that are decoded to see whether a WARC header is there.
HEADER_BYTES = 65_536
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def write_warc(pages: DataFrame, path: str, record_id: str, payload: str, uri: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for each row to a new folder of archives.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is written as response, the others as revisits of it. A null payload is
    empty. Rows that share the smallest id are all responses, and without any id so are
    all rows.
    """
    rows = pages.select(quoted(record_id).alias("id"), F.coalesce(quoted(payload).cast("binary"), F.lit(b"")).alias("payload"), F.coalesce(quoted(uri), F.lit("")).alias("uri"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    firsts = rows.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first")
    rows = rows.join(firsts, "sha1", "left").withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            data = [_member(*r, date) for r in zip(rows.id, rows.uri, rows.sha1, rows.payload, rows.refers_to, strict=True)]
            yield pd.DataFrame({"member": data})

    ids = [F.col(c).cast("string").alias(c) for c in ("id", "refers_to")]
    packed = rows.select(ids[0], "uri", "sha1", "payload", ids[1]).mapInPandas(members, "member binary")
    # The text writer puts a zero byte after each row, which is the one that _member leaves out.
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The response and revisit records of all archives in a folder.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` are those
    of the full payload for both.  A record that the end of its file cuts off has the type
    ``truncated``, no payload, and ``payload_bytes`` counts what is left of it.  Archives
    inside payloads are not read.  A folder with empty files only gives an empty table.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start")).withColumn("end", F.col("start") + range_bytes)
    tasks = 2 * spark.sparkContext.defaultParallelism

    def overruns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            past = [max((after for _, after, _ in members_in_range(*r)), default=0) for r in zip(rows.path, rows.start, rows.end, strict=True)]
            yield pd.DataFrame({"path": rows.path, "start": rows.start, "past": past})

    # A range may begin inside a record whose payload holds records of its own, so each begins past what earlier ones own.
    inner = ranges.where(F.col("end") < F.col("length")).repartition(tasks, "path", "start")
    past = inner.mapInPandas(overruns, "path string, start long, past long")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("start", F.coalesce(F.max("past").over(earlier), F.lit(0)))
    ranges = ranges.join(past, ["path", "start"], "left").select("path", begin.alias("begin"), "end").where("begin < end")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for place in zip(rows.path, rows.begin, rows.end, strict=True):
                held, size = [], 0
                for content, _, whole in members_in_range(*place):
                    if (record := _parsed(content, whole)) is None:
                        continue
                    held.append(record)
                    size += len(record[-1] or b"")
                    if size > 4_000_000 or len(held) >= 5_000:
                        yield pd.DataFrame(held, columns=names)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=names)

    names = [part.split()[0] for part in RECORDS.split(", ")]
    return ranges.repartition(tasks, "path", "begin").mapInPandas(read, RECORDS)


def members_in_range(file: str, start: int, end: int) -> Iterator[tuple[bytes, int, bool]]:
    """The records that start in a byte range of a file that pyarrow can open: content, the place after it, and whether it is whole."""
    from pyarrow.fs import FileSystem

    system, name = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", file))
    start, end = int(start), int(end)
    with system.open_input_file(name) as source:
        source.seek(start)
        data = source.read(end - start + HEADER_BYTES)
        at = data.find(MAGIC)
        while 0 <= at < end - start:
            content, after, whole = _decoded(source, data, start, at)
            if content is None:
                at = data.find(MAGIC, at + 1)
                continue
            yield content, start + after, whole
            at = data.find(MAGIC, after)


def _decoded(source, data: bytes, start: int, at: int) -> tuple[bytes | None, int, bool]:
    """The content of the member at a place if it is a WARC record, the place after it, and whether the file holds all of it."""
    inflate = zlib.decompressobj(31)
    try:
        parts = [inflate.decompress(memoryview(data)[at : at + HEADER_BYTES], 64)]
        if not parts[0].startswith(b"WARC/"):
            return None, at, False
        used = min(len(data), at + HEADER_BYTES)
        parts.append(inflate.decompress(inflate.unconsumed_tail))
        source.seek(start + used)
        while not inflate.eof:
            more = data[used : used + 1_000_000] or source.read(1_000_000)
            if not more:
                break
            used += len(more)
            source.seek(start + used)
            parts.append(inflate.decompress(more))
    except zlib.error:
        return None, at, False
    return b"".join(parts), used - len(inflate.unused_data), inflate.eof


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(content: bytes, whole: bool) -> tuple | None:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = block[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(_fields(http).get("content-length", len(payload))) if whole else len(payload)
    kind = kind if whole else "truncated"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    refers_to = _from_urn(fields.get("warc-refers-to"))
    return _from_urn(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"), refers_to, digest, size, payload if kind == "response" else None


def _urn(value: str) -> str:
    return f"<urn:record:{quote(value, safe='')}>"


def _from_urn(value: str | None) -> str | None:
    """The id inside an urn that this module wrote; other ids stay as they are."""
    if not value or value == "<urn:record:>":
        return None
    return unquote(value[12:-1]) if value.startswith("<urn:record:") else value


def _member(record: str | None, uri: str, sha1: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A record as a gzip member without its last byte, which is zero."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {_urn(record or '')}", f"WARC-Date: {date}"]
    fields += [f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', uri)}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if refers_to:
        fields += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = deflate.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + deflate.flush()
    return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]
