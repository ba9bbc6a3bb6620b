"""Write pages as WARC archives, and read archives by verified record boundaries.

A WARC file is a chain: each record's header gives its length, and with it where
the next one starts. A payload may hold text that looks like a record's start,
so a file can't simply be cut there. Instead every task emits each candidate
with the place of its successor, and only what is reached from the file's start
over these links is a record:

1. Spark's text reader cuts files at the WARC mark, across tasks. Each task
   follows the links inside its part of a file.
2. Pointer jumping over the links between parts finds where each part is entered.
3. Each part marks its records from there. A record with marks inside its payload
   is put together from a second read.

Writing stores equal payloads once: the page with the smallest page_id has the
response, and the others revisit it. Spark's text writer ends each row with the
two line breaks that end a record.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import Scratch, read

MARK = "WARC/1.0\r\n"
END = "\r\n\r\n"
RECORDS_PER_FILE = 50_000
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"  # what revisit records state


def _base32(hex_digest: Column) -> Column:
    """Upper-case base32 of a SHA-1 in hex: ten hex digits make eight characters."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, scratch: Scratch, least_revisit: int = 0) -> None:
    """Write every row of pages (page_id, url, html) as a record; html null counts as empty.

    Payloads of fewer than least_revisit bytes are stored each time. Control
    characters and spaces in a url become %20. Equal payloads under the same
    smallest page_id are all responses; a page without page_id revisits an equal
    one that has it.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    repeated = pages.where(F.col("size") >= least_revisit).groupBy(F.unhex("sha").alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Written first: Spark then knows how few digests repeat, and sends these around instead of every page.
    repeated = scratch.write(repeated.where("n > 1 AND first IS NOT NULL").select("digest", "first"), "repeated")
    pages = pages.join(repeated, F.unhex("sha") == F.col("digest"), "left")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    header = F.concat(
        F.lit(MARK + "WARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{PAGE}"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        _base32(F.col("sha")),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <{PAGE}"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit(END),
    )
    pages.select(F.concat(header, block)).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two marks, with the part of the file that it was read from, in order."""
    lines = spark.read.option("lineSep", MARK).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("raw"))


def parse_record(raw: bytes) -> dict | None:
    """Fields of what follows a mark, None if it is no record. Length: of all but the mark. Payload fields are None if raw ends too early."""
    head, found, block = raw.partition(END.encode())
    fields = dict(re.findall(r"(?m)^([A-Za-z-]+): *([^\r\n]*)", head.decode(errors="replace")))
    size = fields.get("Content-Length", "")
    if not found or not re.fullmatch("[0-9]{1,18}", size):
        return None
    out = {"length": len(head) + len(END) + int(size) + len(END), "type": fields.get("WARC-Type"), "url": fields.get("WARC-Target-URI")}
    for name, field in (("page_id", "WARC-Record-ID"), ("refers_to", "WARC-Refers-To")):
        number = re.fullmatch(f"<{PAGE}(-?[0-9]+)>", fields.get(field, ""))
        out[name] = int(number[1]) if number else None
    out["bytes"] = out["digest"] = None
    if len(block) >= int(size):
        http, _, payload = block[: int(size)].partition(END.encode())
        if not fields.get("Content-Type", "").startswith("application/http"):
            payload = block[: int(size)]
        if out["type"] == "revisit":  # the payload itself is in the record that this one refers to
            told = re.search(rb"(?mi)^content-length: *([0-9]+)", http)
            out["bytes"], out["digest"] = int(told[1]) if told else None, fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        else:
            out["bytes"], out["digest"] = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return out


FIELDS = "type string, url string, page_id long, refers_to long, bytes long, digest string"
NAMES = [field.split()[0] for field in FIELDS.split(", ")]
CANDIDATES = f"file string, part long, part_bytes long, at long, next long, leaves long, {FIELDS}"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[tuple[int, bytes]]]]:
    """(file, part, offset in the part, bytes after the mark, whether a mark stands before) of all segments."""
    key, at = None, 0
    for batch in batches:
        for file, part, raw in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if (file, part) != key:
                key, at = (file, part), 0
            yield file, part, at, raw, part > 0 or at > 0
            at += len(raw) + len(MARK)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of CANDIDATES, part by part. next: where the successor starts; leaves: the first place outside the part that this record leads to."""
    names = [c.split()[0] for c in CANDIDATES.split(", ")]
    rows: list[dict] = []
    key, end = None, 0

    def finished() -> pa.RecordBatch:
        leaves: dict[int, int] = {}
        for row in reversed(rows):
            leaves[row["at"]] = row["leaves"] = leaves.get(row["next"], row["next"])
            row["part_bytes"] = end
        kinds = {"file": pa.string(), "type": pa.string(), "url": pa.string(), "digest": pa.string()}
        return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds.get(n, pa.int64())) for n in names]))

    for file, part, at, raw, marked in _parts(batches):
        if (file, part) != key:
            if rows:
                yield finished()
            key, rows = (file, part), []
        end = at + len(raw) + len(MARK)
        # Offsets count from what follows the mark.
        record = (parse_record(raw) if marked else None) or {"length": None}
        following = at + record.pop("length") + len(MARK) if record["length"] is not None else None
        rows.append({"file": file, "part": part, "at": at, "next": following, **record})
    if rows:
        yield finished()


def _entered(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """file and start of the records at which the chain from a file's start enters its parts, by pointer jumping."""
    jumps = candidates.select("file", "start", F.col("leaves").alias("to")).where("to IS NOT NULL")
    reached = candidates.where(F.col("start") == len(MARK)).select("file", "start")
    known = reached.count()
    while True:
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("to").alias("start"))
        reached = scratch.write(reached.union(further).distinct(), "reached")
        now = reached.count()
        if now == known:
            return reached
        known = now
        twice = jumps.join(jumps.select("file", F.col("start").alias("to"), F.col("to").alias("then")), ["file", "to"], "left")
        jumps = scratch.write(twice.select("file", "start", F.coalesce("then", "to").alias("to")), "jumps")


def _on_chain(frame: pd.DataFrame) -> pd.DataFrame:
    """The records of one part of a file that follow from the one where the chain enters it."""
    following = dict(zip(frame.start, frame.then))
    keep = set()
    for at in frame.start[frame.entered]:
        while at in following and at not in keep:
            keep.add(at)
            at = following[at]
    return frame.loc[frame.start.isin(keep), ["file", "start"]]


def _join_pieces(table: pa.Table) -> pa.Table:
    """The record whose segments these are."""
    raw = MARK.encode().join(table.sort_by("start").column("raw").to_pylist())
    record = parse_record(raw)
    return pa.Table.from_pylist([record], pa.schema([(n, pa.string() if n in ("type", "url", "digest") else pa.int64()) for n in NAMES]))


def read_archives(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """type, url, page_id, refers_to, bytes and digest (base32 SHA-1) of the payload of every record under path.

    What can't be reached from a file's start is no record: marks inside
    payloads, and all that follows a broken header. A last record that ends too
    early is left out.
    """
    found = scratch.write(_segments(spark, path).mapInArrow(_candidates, CANDIDATES), "candidates")
    parts = found.groupBy("file", "part").agg(F.max("part_bytes").alias("size"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = parts.select("file", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    found = found.where("next IS NOT NULL").join(base, ["file", "part"])
    found = found.select("file", "part", *NAMES, *((F.col("base") + F.col(c)).alias(to) for c, to in (("at", "start"), ("next", "then"), ("leaves", "leaves"))))
    links = found.select("file", "part", "start", "then").join(_entered(found, scratch).withColumn("entered", F.lit(True)), ["file", "start"], "left")
    chain = links.fillna(False, ["entered"]).groupBy("file", "part").applyInPandas(_on_chain, "file string, start long")
    records = scratch.write(found.join(chain, ["file", "start"]), "records")
    whole, cut = records.where("digest IS NOT NULL").select(NAMES), records.where("digest IS NULL").select("file", F.col("start").alias("first"), "then")
    if cut.isEmpty():
        return whole

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, part, at, raw, _ in _parts(batches):
            yield pa.RecordBatch.from_pylist([{"file": file, "part": part, "at": at, "raw": raw}])

    again = _segments(spark, path).mapInArrow(pieces, "file string, part long, at long, raw binary").join(base, ["file", "part"])
    again = again.select("file", (F.col("base") + F.col("at")).alias("start"), "raw").join(cut, "file").where("start >= first AND start < then")
    return whole.union(again.groupBy("file", "first").applyInArrow(_join_pieces, FIELDS).where("digest IS NOT NULL"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) as archives in the shared folder and read them back.

    Returns for every row page_id, payload_bytes, payload_digest, record_type and
    refers_to, as the archives tell. See write_archives for nulls and repeated rows.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "warc")
    write_archives(pages, f"{scratch.root}/archives", scratch)
    return read_archives(spark, f"{scratch.root}/archives", scratch).select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written as WARC archives and read back."""
    return archived_pages(read(spark, data_dir, "pages"))
