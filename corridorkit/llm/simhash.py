"""Near-duplicate documents by SimHash.

Fingerprints are compared through a segment-popcount embedding: a fingerprint becomes the
number of set bits in each of its 32 two-bit segments. The Manhattan distance of two such
vectors is never larger than the number of differing bits, so fingerprints within ``k`` bits
lie within ``k`` in the embedding, where at most ``k`` segments differ. With the segments in
``2 k`` groups, some ``k`` groups then agree in full. Each choice of ``k`` groups is a grid whose cells
hold the fingerprints that agree there; only fingerprints of one cell are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corridorkit.llm.batches import with_text_columns
from corridorkit.llm.components import connected
from corridorkit.llm.shared import stored, unused_name
from corridorkit.session import bounded_broadcast

MAX_BITS = 3
SHINGLE_WORDS = 3
EVERY_OTHER_BIT = 0x5555555555555555
# Cells up to this size are compared pair by pair; larger ones by searching outwards from a member.
SMALL_CELL = 16
SHINGLES_AT_A_TIME = 1 << 16


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of ``size`` words, repeats included, as a signed 64-bit number.

    A-Z count as small letters. A text of fewer words is one shingle; one without words has 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(size, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size] + 1])
    spans, total, set_bits = list(zip(starts.tolist(), ends[size - 1 :].tolist())), len(starts), np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_A_TIME):
        part = spans[at : at + SHINGLES_AT_A_TIME]
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in part), np.uint64, len(part))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.int64)[0])


def with_fingerprints(df: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, name: str = "fingerprint", keep_text: bool = False) -> DataFrame:
    """``df`` with the SimHash of each whole text; a null text counts as empty."""

    def prepare() -> Callable[[list[str]], tuple[list[int]]]:
        return lambda texts: ([fingerprint(x, size) for x in texts],)

    return with_text_columns(df, text, T.StructType([T.StructField(name, T.LongType())]), prepare, keep_text)


def segment_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of two arrays of segment counts (a two-bit field per segment)."""
    high, low = np.uint64(EVERY_OTHER_BIT << 1), np.uint64(EVERY_OTHER_BIT)
    # Counts are 0, 1 or 2: they differ by 2 where one is 0 and the other 2, else by whether they differ.
    differ = a ^ b
    ones, twos = differ & low, differ & high
    return np.bitwise_count(ones) + 2 * np.bitwise_count(twos & ~(ones << np.uint64(1)))


def near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Where the fingerprints, given with their segment counts, differ in at most ``bits`` bits."""
    found = segment_distance(a[1], b[1]) <= bits
    found[found] = np.bitwise_count((a[0] ^ b[0])[found]) <= bits
    return found


def links_in_cell(cell: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Links that join the near members of one cell: a tree for each cluster, not all pairs."""
    rest = cell
    while rest.shape[1] > 1:
        frontier, rest = [rest[:, 0]], rest[:, 1:]
        while frontier and rest.shape[1]:
            member = frontier.pop()
            found = near(rest, member, bits)
            if found.any():
                reached = rest[:, found]
                yield np.stack([np.full(reached.shape[1], member[0]), reached[0]])
                frontier += list(reached.T)
                rest = rest[:, ~found]


def links_in_cells(cells: np.ndarray, members: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Links within each run of equal ``cells``; ``members``: fingerprints and their segment counts."""
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    sizes = np.diff([*starts, len(cells)])
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for step in range(1, min(SMALL_CELL, int(sizes.max()))):
        at = np.flatnonzero((cells[:-step] == cells[step:]) & small[:-step])
        if not len(at):
            break
        at = at[near(members[:, at], members[:, at + step], bits)]
        yield np.stack([members[0, at], members[0, at + step]])
    for k in np.flatnonzero(sizes > SMALL_CELL):
        yield from links_in_cell(members[:, starts[k] : starts[k] + sizes[k]], bits)


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints of ``prints`` that differ in at most ``bits`` bits.

    Every two fingerprints that can be joined by such steps are joined by the links returned; of a
    dense cluster these are a few per member rather than all pairs.
    """
    groups, segments = 2 * bits, 32
    edges = [2 * (segments * g // groups) for g in range(groups + 1)]
    parts = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    bit, next_bit = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    one, both = (x.bitwiseAND(F.lit(EVERY_OTHER_BIT)) for x in (bit.bitwiseXOR(next_bit), bit.bitwiseAND(next_bit)))
    counts = one.bitwiseOR(F.shiftleft(both, 1))
    cells = (
        prints.select("fingerprint").distinct()
        .withColumn("counts", counts)
        .select("fingerprint", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in signed])).alias("grid", "corner"))
        # A cell is known by a 64-bit hash: cells that clash are compared in vain, none is missed.
        .select("fingerprint", "counts", F.xxhash64("grid", "corner").alias("cell"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell; the last cell of a batch waits for the next one."""
        held: list[np.ndarray] = []
        for batch in filter(len, batches):
            rows = np.stack([batch.column(n).to_numpy() for n in ("fingerprint", "counts", "cell")])
            change = np.flatnonzero(rows[2] != rows[2, -1])
            if not len(change) and (not held or held[0][2, 0] == rows[2, 0]):
                held.append(rows)
                continue
            cut = change[-1] + 1 if len(change) else 0
            yield from linked(np.concatenate([*held, rows[:, :cut]], axis=1))
            held = [rows[:, cut:]]
        if held:
            yield from linked(np.concatenate(held, axis=1))

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in links_in_cells(rows[2], rows[:2].view(np.uint64), bits):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    by_cell = cells.repartition("cell").sortWithinPartitions("cell")
    return by_cell.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, bits: int = MAX_BITS, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its fingerprint (16 hex digits) and component: the smallest ``doc_id`` it is linked with.

    Documents are linked when their fingerprints differ in at most ``bits`` bits, directly or through
    others. Documents without words share the fingerprint zero and are linked like any other. Repeated
    rows are returned as often as they come; a null ``doc_id`` is in its component but doesn't name it,
    unless no other does.
    """
    prints = stored(with_fingerprints(docs.select("doc_id", "text"), size=size).select("doc_id", "fingerprint"), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(near_links(prints, bits))
    # Most fingerprints have no link: these are components of their own.
    grouped = first.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = grouped.select("fingerprint", "root").join(named, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, bits: int = MAX_BITS, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest ``doc_id``.

    Of repeated rows one stays; a null ``doc_id`` gives way to any other.
    """
    row, mark = unused_name(docs, "row_number"), unused_name(docs, "row_print")
    printed = with_fingerprints(docs.withColumn(row, F.monotonically_increasing_id()), size=size, name=mark, keep_text=True)
    printed = stored(printed, "printed-documents")
    prints = printed.select(F.col(row).alias("_row"), "doc_id", F.col(mark).alias("fingerprint"))
    roots = connected(near_links(prints, bits))
    rows = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("_row", "doc_id", F.coalesce("root", "fingerprint").alias("group"))
    first = rows.groupBy("group").agg(F.count("*").alias("members"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first"))
    # The rows to drop are the smaller part. While their numbers are few they are broadcast, so no text is shuffled.
    dropped = stored(rows.join(first.where("members > 1"), "group").where("_row != first").select("_row"), "dropped-rows")
    return printed.join(bounded_broadcast(dropped.withColumnRenamed("_row", row)), row, "left_anti").select(*docs.columns)
