"""Documents with nearly the same word shingles, joined through a token-group matrix.

Each document is the set of its shingles. Sets that share one of their smallest hashes go into one
group, so near copies lie together. The matrix holds, for each group, the union of its members'
rarest shingles. A set can only be similar to a member of another group if enough of its own
rarest shingles are in that union; only such groups are opened, and the full sets decide.

A link needs at least ceil(p |A|) common shingles. Without the last ceil(p |A|) - k of A in some fixed
order, k of the common ones are left, and the same k for B: this is what the matrix is asked for.
The order puts frequent shingles last, so passages that many documents share open no groups.

Sets take several times the space of the texts that they come from. So only texts are written and
shuffled, and each step makes the sets anew inside its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridorkit.llm.components import connected
from corridorkit.llm.shared import stored
from corridorkit.session import bounded_broadcast

SHINGLE_WORDS, PERCENT = 4, 85
# Hashes that a set offers as its group; common shingles asked of the matrix.
MARKS, SHARED = 4, 3
# Counters of the frequency sketch that orders the shingles; it only decides how much is compared.
SKETCH_BITS = 18
# Larger groups are split, so one fits into a task.
GROUP_SETS, GROUP_SHINGLES = 4096, 1 << 21
CHUNK_ROWS = 256
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over the whole range, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as small letters, fewer words are one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    coded = pa.array(words, pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        total = total * FACTOR + hashes[at : at + len(total)]
    return np.unique(mixed(total))


def with_sets(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` its text, the number of its shingles, a key that equal sets share, and the set's marks.

    Each task adds a row that has nothing but ``counts``: how many of its sets hold shingles of each counter of the sketch.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, last = np.zeros(1 << SKETCH_BITS, np.uint32), None
        for batch in batches:
            for at in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                sets = [shingle_set(x.as_py() or b"", size) for x in part.column(2)]
                for s in sets:
                    np.add.at(counts, places(s), 1)
                columns = [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                    pa.array([s[:MARKS].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    part.column(2),
                    pa.nulls(len(part), pa.binary()),
                ]
                last = pa.RecordBatch.from_arrays([*part.columns[:2], *columns], names=["doc_id", "row", "n_shingles", "set", "marks", "text", "counts"])
                yield last
        if last:
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, c.type) for c in last.columns[:-1]), pa.array([counts.tobytes()], pa.binary())], names=last.schema.names)

    source = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(make, f"doc_id {kind}, row long, n_shingles long, set long, marks array<long>, text binary, counts binary")


def places(shingles: np.ndarray) -> np.ndarray:
    """Counter of the sketch that each shingle belongs to."""
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def frequency_sketch(counts: DataFrame) -> np.ndarray:
    """How many sets hold shingles of each counter, over all sets; its size is fixed."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for x in batch.column(0):
                total += np.frombuffer(x.as_buffer(), np.uint32)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    parts = counts.mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    sketch = np.zeros(1 << SKETCH_BITS, np.int64)
    sketch[parts["at"].to_numpy(np.int64)] = parts["n"].to_numpy(np.int64)
    return sketch


def needed(size: int, percent: int) -> int:
    """Fewest shingles that a set of this size has in common with any similar one."""
    return -(-percent * size // 100)


def rare_shingles(sets: DataFrame, sketch: np.ndarray, percent: int, size: int) -> DataFrame:
    """Those shingles of each set of which any similar set has SHARED as well (or all common ones, if fewer)."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            picked = []
            for x in batch.column(1):
                s = shingle_set(x.as_py(), size)
                # Sorted by hash, so a stable sort by frequency is one order for all sets.
                picked.append(s[np.argsort(sketch[places(s)], kind="stable")[: len(s) - needed(len(s), percent) + SHARED]])
            keys = np.repeat(batch.column(0).to_numpy(), [len(p) for p in picked])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate(picked).view(np.int64))], names=["set", "shingle"])

    return sets.select("set", "text").mapInArrow(pick, "set long, shingle long")


def grouped(sets: DataFrame) -> DataFrame:
    """The group of each set: the mark that most other sets have too; large groups are split."""
    marks = sets.select("set", "n_shingles", F.explode("marks").alias("mark"))
    common = marks.groupBy("mark").agg(F.count("*").alias("n"))
    best = F.max(F.struct("n", "mark"))["mark"]
    chosen = stored(marks.join(common, "mark").groupBy("set", "n_shingles").agg(best.alias("mark")), "marks")
    sizes = chosen.groupBy("mark").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total"))
    parts = F.greatest(F.ceil(F.col("members") / GROUP_SETS), F.ceil(F.col("total") / GROUP_SHINGLES))
    return chosen.join(sizes.withColumn("parts", parts), "mark").select(
        "set", F.xxhash64("mark", F.pmod(F.xxhash64("set"), "parts")).alias("group"), (F.col("members") / F.col("parts")).cast("long").alias("members"), "n_shingles"
    )


def visits(sets: DataFrame, groups: DataFrame, sketch: np.ndarray, percent: int, size: int) -> DataFrame:
    """Other groups that each set must be compared with. Of two groups the sets of the smaller one visit the larger."""
    # Shingles of one set only, which most are, can't link anything.
    holders = F.count("*").over(Window.partitionBy("shingle"))
    rare = rare_shingles(sets, sketch, percent, size).withColumn("holders", holders).where("holders > 1").drop("holders").join(groups, "set")
    rare = stored(rare, "rare-shingles")
    matrix = rare.select("shingle", F.col("group").alias("to"), F.struct("members", "group").alias("to_size")).distinct()
    met = rare.join(matrix, "shingle").where(F.struct("members", "group") < F.col("to_size"))
    enough = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * percent / 100))
    return met.groupBy("set", "to", "n_shingles").agg(F.count("*").alias("hits")).where(F.col("hits") >= enough).select("set", F.col("to").alias("group"))


def similar(one: np.ndarray, sizes: np.ndarray, index: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Which members of an opened group are similar to the set ``one``."""
    shingles, owners = index
    low, high = np.searchsorted(shingles, one), np.searchsorted(shingles, one, "right")
    found = high - low
    at = np.arange(found.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(found)[:-1]]), found)
    common = np.bincount(owners[at], minlength=len(sizes))
    return np.flatnonzero(100 * common >= percent * (len(one) + sizes - common))


def links_in_group(members: list[tuple[int, np.ndarray]], visitors: Iterator[tuple[int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all similar members and visitors: a few for each set, not all pairs."""
    keys, sizes = [k for k, _ in members], np.array([len(s) for _, s in members])
    shingles, owners = np.concatenate([s for _, s in members]), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(shingles, kind="stable")
    index, part = (shingles[order], owners[order]), np.arange(len(members))
    for k, (key, s) in enumerate(members):
        for other in np.unique(part[similar(s, sizes, index, percent)]):
            if other != part[k]:
                yield key, keys[other]
                part[part == other] = part[k]
    for key, s in visitors:
        for other in np.unique(part[similar(s, sizes, index, percent)]):
            yield key, keys[other]


def similar_links(sets: DataFrame, sketch: np.ndarray, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Links ``a``, ``b`` between distinct non-empty ``sets`` that lead from each set to all that it is similar to, directly or through others."""
    groups = stored(grouped(sets), "groups")
    visiting = stored(visits(sets, groups, sketch, percent, size), "visits")
    several = groups.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group").union(visiting.select("group")).distinct()
    members = groups.select("set", "group").join(several, "group", "left_semi").select("set", "group", F.lit(False).alias("visitor"))
    opened = stored(members.union(visiting.select("set", "group", F.lit(True))), "opened-groups")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come group by group, members first; only the members of one group are held."""
        rows = ((g, v, k, shingle_set(t.as_py(), size)) for b in batches for g, v, k, t in zip(*(b.column(c).to_pylist() for c in range(3)), b.column(3)))
        row = next(rows, None)
        while row:
            group, members, links = row[0], [], []
            while row and row[0] == group and not row[1]:
                members.append((row[2], row[3]))
                row = next(rows, None)

            def visitors() -> Iterator[tuple[int, np.ndarray]]:
                nonlocal row
                while row and row[0] == group:
                    yield row[2], row[3]
                    row = next(rows, None)

            links = list(links_in_group(members, visitors(), percent))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    ready = sets.select("set", "text").join(bounded_broadcast(opened), "set").select("group", "visitor", "set", "text")
    return ready.repartition("group").sortWithinPartitions("group", "visitor").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its number of distinct shingles and its component: the smallest ``doc_id`` that links lead to.

    Documents link when at least ``percent`` of the shingles that either has are in both. Texts without words have no
    shingles and link with nothing. Repeated rows are returned as often as they come; a null ``doc_id`` doesn't
    name a component unless it is alone.
    """
    made = stored(with_sets(docs, size), "shingled-texts", compression="zstd")
    rows, sketch = made.where("counts is null"), frequency_sketch(made.select("counts").where("counts is not null"))
    filled = rows.where("n_shingles > 0")
    copies = filled.groupBy("set").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.count("*").alias("n"))
    copies = stored(copies, "distinct-sets")
    # Copies are the smaller part: while the list of their rows is short it is broadcast, so no set is shuffled.
    extra = filled.select("set", "row").join(copies.where("n > 1").select("set", F.col("row").alias("kept")), "set").where("row != kept")
    distinct = filled.join(bounded_broadcast(stored(extra.select("row"), "copies")), "row", "left_anti")
    roots = connected(similar_links(distinct, sketch, percent, size))
    named = copies.join(roots, F.col("set") == F.col("node"), "left").select("set", "first_id", F.coalesce("root", "set").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = named.join(smallest, "root").select("set", "component_id")
    return rows.select("doc_id", "n_shingles", "set").join(component, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
