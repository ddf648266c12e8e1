"""WARC archives of web pages: a deterministic sharded writer, and its reader.

Records are range-sorted by page id; each range is written as files of gzip members that roll
over at a compressed size. The ranges follow from the pages alone, so the same pages give the same
files in every run, whatever the cluster. A task writes under a temporary name and renames each
file when it is whole; the manifest, a table that lists the files of finished tasks with their
first and last page, decides what belongs to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corridorkit.llm.shared import stored
from corridorkit.session import new_run_dir
from corridorkit.sources.shared_files import file_system, new_file, shared_uri

ROLL_BYTES = 256 << 20
# A range holds about RANGE_BYTES of payloads. Small tables get up to SPREAD ranges, of at least LEAST_BYTES.
RANGE_BYTES, SPREAD, LEAST_BYTES = 1 << 30, 64, 4 << 20
# Page ids that are looked at to cut one range from the next.
IDS_PER_RANGE = 32
LEVEL = 6
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, first_page long, last_page long, records long, compressed_bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def base32(digest: bytes) -> str:
    """A digest as WARC headers spell it."""
    return base64.b32encode(digest).decode()


def record_id(page_id: int | None, url: str | None) -> str:
    """The same identifier for the same page whenever it is written."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def one_line(value: object) -> str:
    """A header value; line ends inside it would start a new header."""
    return " ".join(str(value).splitlines())


def record(page: dict, date: str) -> bytes:
    """One record: a response with the payload, or a revisit that names the response instead.

    ``page``: page_id, url, payload (bytes), original and original_url (of the response, or None).
    """
    payload, revisit = page["payload"], page["original"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base32(hashlib.sha1(payload).digest())}",
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {
            "WARC-Profile": PROFILE,
            "WARC-Refers-To": record_id(page["original"], page["original_url"]),
            "WARC-Refers-To-Target-URI": page["original_url"],
            "WARC-Refers-To-Page-ID": page["original"],
        }
    lines = "".join(f"{k}: {one_line(v)}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class ShardWriter:
    """Files of one range, each named once it is whole."""

    def __init__(self, folder: str, shard: int, roll_bytes: int) -> None:
        self.folder, self.shard, self.roll_bytes = folder, shard, roll_bytes
        self.file, self.done, self.row = ExitStack(), 0, None

    def add(self, page_id: int | None, raw: bytes) -> Iterator[dict]:
        """Write one record as a gzip member; yields the manifest row of a file that became full."""
        if self.row is None:
            path = f"{self.folder}/pages-{self.shard:06d}-{self.done:04d}.warc.gz"
            self.out = self.file.enter_context(new_file(path))
            self.row = {"path": path, "first_page": page_id, "records": 0, "compressed_bytes": 0}
        pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        member = pack.compress(raw) + pack.flush()
        self.out.write(member)
        self.row["last_page"] = page_id
        self.row["records"] += 1
        self.row["compressed_bytes"] += len(member)
        if self.row["compressed_bytes"] >= self.roll_bytes:
            yield from self.finish()

    def finish(self) -> Iterator[dict]:
        """Give the open file its name; yields its manifest row."""
        if self.row is not None:
            self.file.close()
            yield self.row
            self.row, self.done = None, self.done + 1


def range_starts(keys: DataFrame) -> list[int]:
    """First page id of each range but the first; the same for the same pages, however they are partitioned.

    ``keys``: page_id and size of every page. The ids that cut the ranges come from those with the
    smallest share of hashes: about ``IDS_PER_RANGE`` numbers for each ``RANGE_BYTES`` of pages reach the driver.
    """
    total, count = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("page_id")).first()
    ranges = max(total // RANGE_BYTES, min(SPREAD, total // LEAST_BYTES))
    if ranges < 2:
        return []
    share = max(1, count // (ranges * IDS_PER_RANGE))
    seen = keys.where(F.pmod(F.xxhash64("page_id"), F.lit(share)) == 0).groupBy("page_id").agg(F.sum("size").alias("size"))
    seen = seen.where("page_id IS NOT NULL").toArrow().sort_by("page_id")
    step, starts, before, current = max(1, pc.sum(seen["size"]).as_py() or 0) / ranges, [], 0, 0
    for page_id, size in zip(seen["page_id"].to_pylist(), seen["size"].to_pylist()):
        if before // step > current:
            current = before // step
            starts.append(page_id)
        before += size
    return starts


def range_of(page_id: str, starts: list[int]) -> Column:
    """Number of the range that holds a page, found in two steps so that many ranges cost few comparisons."""
    if not starts:
        return F.lit(0)
    width = max(1, int(len(starts) ** 0.5))
    groups = [starts[k : k + width] for k in range(0, len(starts), width)]
    firsts, inner = (F.from_json(F.lit(json.dumps(x)), t) for x, t in (([g[0] for g in groups], "array<bigint>"), (groups, "array<array<bigint>>")))
    upto = lambda numbers: F.size(F.filter(numbers, lambda start: start <= F.col(page_id)))
    group = upto(firsts)
    return F.when(F.col(page_id).isNull() | (group == 0), 0).otherwise((group - 1) * width + upto(F.get(inner, group - 1)))


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; returns the manifest.

    ``folder`` is a path as Spark takes it, on storage that every executor can write to. Of records with
    equal payloads of at least ``least_bytes`` bytes the one with the smallest page id holds
    the payload and the others revisit it. A null html is an empty payload. Repeated rows with
    the smallest id are responses too; a null id revisits any other. The date stands in each
    record's header, as a page has none of its own.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    keys = stored(rows.select("page_id", "url", "digest", F.length("payload").cast("long").alias("size")), "archive-keys")
    starts = range_starts(keys)
    held = keys.where(F.col("size") >= least_bytes)
    # Only payloads that come more than once are joined back, as rows without the payload.
    shared = held.groupBy("digest").agg(F.count("*").alias("copies"), F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias("first"))
    shared = shared.where("copies > 1").select("digest", F.col("first.page_id").alias("original"), F.col("first.url").alias("original_url"))
    revisits = held.select("digest", "page_id").join(shared, "digest").where("original is not null and not page_id <=> original").distinct()
    # Each page follows the row that says what it revisits, so payloads are shuffled once.
    none = F.lit(None)
    both = rows.select("page_id", "digest", F.lit(1).alias("part"), "url", "payload", none.cast("long").alias("original"), none.cast("string").alias("original_url"))
    both = both.unionByName(revisits.withColumn("part", F.lit(0)), allowMissingColumns=True)
    ranged = both.withColumn("shard", range_of("page_id", starts)).repartitionById(len(starts) + 1, "shard")
    ranged = ranged.sortWithinPartitions("shard", "page_id", "digest", "part", "url")
    target, manifest = shared_uri(pages.sparkSession, folder), to_arrow_schema(StructType.fromDDL(MANIFEST))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, revisit = None, {}
        done: list[dict] = []
        for batch in batches:
            for row in map(dict, map(lambda i: zip(batch.schema.names, (c[i].as_py() for c in batch.columns)), range(batch.num_rows))):
                if out is None or out.shard != row["shard"]:
                    done += out.finish() if out else []
                    out = ShardWriter(target, row["shard"], roll_bytes)
                if not row["part"]:
                    revisit = row
                    continue
                if revisit and (revisit["page_id"], revisit["digest"]) == (row["page_id"], row["digest"]):
                    row |= {k: revisit[k] for k in ("original", "original_url")}
                done += out.add(row["page_id"], record(row, date))
        if out is not None:
            done += out.finish()
            yield pa.RecordBatch.from_pylist(done, schema=manifest)

    return stored(ranged.mapInArrow(write, MANIFEST), "archive-manifest")


def read_record(stream: gzip.GzipFile) -> tuple[dict[str, str], bytes] | None:
    """Headers and block of the next record, or None at the end."""
    if not stream.readline():
        return None
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
    block = stream.read(int(headers["Content-Length"]))
    if stream.read(4) != b"\r\n\r\n" or f"sha1:{base32(hashlib.sha1(block).digest())}" != headers["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
    return headers, block


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files that ``manifest`` lists; checks every digest.

    ``payloads``: whether to return them too; a revisit has none. Files are streamed, a record at a time.
    """
    files = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            source, name = file_system(path)
            with source.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, held = [], 0
                while found := read_record(stream):
                    headers, block = found
                    payload = block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None
                    if payload is not None and f"sha1:{base32(hashlib.sha1(payload).digest())}" != headers["WARC-Payload-Digest"]:
                        raise ValueError(f"damaged payload {headers['WARC-Record-ID']}")
                    number = lambda key: int(headers[key]) if key in headers else None
                    rows.append((
                        number("WARC-Page-ID"), headers.get("WARC-Target-URI"), headers["WARC-Type"], number("WARC-Refers-To-Page-ID"),
                        number("WARC-Payload-Length"), headers["WARC-Payload-Digest"].removeprefix("sha1:"), payload if payloads else None,
                    ))
                    held += len(payload or b"") if payloads else 0
                    if len(rows) >= 5_000 or held >= 32 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=NAMES)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=NAMES)

    return manifest.select("path").repartition(files, "path").mapInArrow(read, RECORDS)


NAMES = [x.split()[0] for x in RECORDS.split(", ")]
TYPES = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[x.split()[1]] for x in RECORDS.split(", ")]


def archive_report(pages: DataFrame, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to new archives in the session's shared folder and list the records read back."""
    folder = new_run_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder, date), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
