"""Phrases whose words come together more often than chance, counted exactly.

Words that occur often enough get an id by falling frequency. The ids of a text, two neighbours at
a time, are places in a large table cut into square tiles. Frequent words fill the first tiles,
which are counted directly in dense arrays; the pairs of sparse tiles are sorted and counted.
Frequent pairs get ids of their own, and neighbouring pairs are counted in the same way, which
gives phrases of three words, and so on: a phrase is never more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridorkit.llm.batches import CHUNK_ROWS
from corridorkit.llm.shared import stored

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
# Side of a tile. A tile is counted densely where a block of text has at least one pair for so many of its cells.
TILE, CELLS_A_PAIR = 1024, 64
# Pairs counted at a time, and ids that are given by rank and sent to all tasks (12 bytes each).
# Rarer words and phrases beyond these are known by a hash, so the bound costs speed, never results.
BLOCK, RANKED = 1 << 19, 1 << 22
BREAK = 0
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
PHRASE = "id long, lang string, words array<string>, f long"


def word_blocks(texts: Iterator[bytes]) -> Iterator[np.ndarray]:
    """Words of each text in small letters, with a full stop wherever a piece ends."""
    for text in texts:
        yield text.lower().translate(BREAKS).replace(b".", b" . ").split()


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of at most ``rows``; memory that Arrow no longer needs goes back after each."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
            pa.default_memory_pool().release_unused()


@dataclass
class Ids:
    """Ids of frequent keys (64-bit hashes): their rank from 1 on, or the hash itself for those beyond the ranked ones."""

    keys: np.ndarray
    ranks: np.ndarray
    complete: bool

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], BREAK if self.complete else beyond_ranks(keys))

    def stored_as(self) -> str:
        """Type that the ids of texts are kept in: short where all of them are ranks."""
        return "i4" if self.complete else "i8"


def beyond_ranks(keys: np.ndarray) -> np.ndarray:
    """Ids that no rank can have."""
    return keys | np.int64(-1 << 63)


def ranked(frequent: DataFrame) -> tuple[DataFrame, Ids]:
    """``frequent`` (``key``, ``f``) with ``id``, and the ids for use in tasks."""
    top = frequent.select("key", "f").orderBy(F.desc("f"), "key").limit(RANKED + 1).toPandas()["key"].to_numpy(np.int64)
    complete, top = len(top) <= RANKED, top[:RANKED]
    order = np.argsort(top)
    ids = Ids(top[order], order + 1, complete)

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("id", pa.array(ids.of(batch.column("key").to_numpy())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frequent.schema)
    return frequent.mapInArrow(give, f"{fields}, id long"), ids


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of ids; pairs of ranks never share one."""
    ranks = (a >= 0) & (b >= 0)
    return np.where(ranks, (a << 32) | b, (a * np.int64(-7046029254386353131)) ^ (b * np.int64(-4417276706812531889)))


def neighbours(ids: np.ndarray, levels: list[Ids]) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring ids after each level has turned pairs into ids; those at a break are left out."""
    for level in levels:
        a, b = ids[:-1], ids[1:]
        ids = np.where((a != BREAK) & (b != BREAK), level.of(pair_keys(a, b)), BREAK)
    at = np.flatnonzero((ids[:-1] != BREAK) & (ids[1:] != BREAK))
    return ids[at], ids[at + 1]


def counted(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs with their counts: dense tiles by place, the rest by sorting."""
    near = (a > 0) & (b > 0) & (a < 64 * TILE) & (b < 64 * TILE)
    tile = np.where(near, a // TILE * 64 + b // TILE, 64 * 64)
    dense = np.bincount(tile, minlength=64 * 64 + 1) * CELLS_A_PAIR >= TILE * TILE
    dense[-1] = False
    for t in np.flatnonzero(dense):
        here = tile == t
        cells = np.bincount(a[here] % TILE * TILE + b[here] % TILE, minlength=TILE * TILE)
        found = np.flatnonzero(cells)
        yield t // 64 * TILE + found // TILE, t % 64 * TILE + found % TILE, cells[found]
    rest = ~dense[tile]
    a, b = a[rest], b[rest]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else np.zeros(0, int)
    yield a[first], b[first], np.diff(np.append(first, len(a)))


def id_texts(docs: DataFrame, ids: Ids) -> DataFrame:
    """The ids of the words of each text, with a break after each piece; see :meth:`Ids.stored_as`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK_ROWS):
            langs, made = np.array(batch.column(0).to_pylist(), object), [b""] * len(batch)
            for lang in set(langs):
                own = np.flatnonzero(langs == lang)
                words = [pa.array(w, pa.binary()) for w in word_blocks(batch.column(1)[i].as_py() for i in own.tolist())]
                coded, seed = pa.concat_arrays(words).dictionary_encode(), xxhash.xxh64_intdigest(lang.encode(), 42)
                distinct = coded.dictionary.to_pylist()
                known = ids.of(np.array([xxhash.xxh64_intdigest(w, seed) for w in distinct], np.uint64).view(np.int64))
                known[[w == b"." for w in distinct]] = BREAK
                found = known[coded.indices.to_numpy()].astype(ids.stored_as())
                for i, part in zip(own, np.split(found, np.cumsum([len(w) for w in words])[:-1])):
                    made[i] = part.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["ids"])

    return docs.select("lang", "text").mapInArrow(encode, "ids binary")


def pair_counts(texts: DataFrame, kind: str, levels: list[Ids]) -> DataFrame:
    """How often each two ids are neighbours, over all ``texts``, whose ids are of type ``kind``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, 8 * CHUNK_ROWS):
            for text in batch.column(0):
                ids = np.frombuffer(text.as_py(), kind)
                held += [ids, np.zeros(1, kind)]
                size += len(ids) + 1
                if size >= BLOCK:
                    yield from rows(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield from rows(np.concatenate(held))

    def rows(ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for part in counted(*neighbours(ids.astype(np.int64), levels)):
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in part], names=["a", "b", "f"])

    return texts.mapInArrow(count, "a long, b long, f long").groupBy("a", "b").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Every phrase of 1 to ``max_words`` words with its count, if ``min_count`` or more, and the number of words, by ``lang``.

    ``docs`` has ``text`` and ``lang``; null texts count as empty, null languages as ``und``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8 * CHUNK_ROWS):
            langs, texts = batch.column(0).to_pylist(), batch.column(1)
            for lang in sorted(set(langs)):
                words = [pa.array(w, pa.binary()) for w in word_blocks(t.as_py() for t, x in zip(texts, langs) if x == lang)]
                found = pa.concat_arrays(words).value_counts()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), found.field("values").cast(pa.string()), found.field("counts")], names=["lang", "word", "f"]
                )

    words = docs.mapInArrow(count_words, "lang string, word string, f long").where("word != '.'")
    words = stored(words.groupBy("lang", "word").agg(F.sum("f").alias("f")), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    numbered, ids = ranked(words.where(F.col("f") >= min_count).withColumn("key", F.xxhash64("lang", "word")))
    phrases = [stored(numbered.select("id", "lang", F.array("word").alias("words"), "f"), "phrases")]
    texts, kind, levels = stored(id_texts(docs, ids), "word-ids"), ids.stored_as(), []
    for _ in range(max_words - 1):
        pairs = stored(pair_counts(texts, kind, levels).where(F.col("f") >= min_count), "pairs")
        numbered, ids = ranked(with_pair_keys(pairs))
        first = phrases[-1].select(F.col("id").alias("a"), "lang", "words")
        last = phrases[-1].select(F.col("id").alias("b"), F.element_at("words", -1).alias("next"))
        named = numbered.join(first, "a").join(last, "b").select("id", "lang", F.array_append("words", F.col("next")).alias("words"), "f")
        phrases.append(stored(named, "phrases"))
        levels.append(ids)
    found = phrases[0]
    for more in phrases[1:]:
        found = found.union(more)
    return found.select("lang", "words", "f"), totals


def with_pair_keys(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the key that tasks know each pair by."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(pair_keys(batch.column("a").to_numpy(), batch.column("b").to_numpy())))

    return pairs.select("a", "b", "f").mapInArrow(add, "a long, b long, f long, key long")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, absorb: int = 100, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of 2 to ``max_words`` words with count a, cut into parts with counts l and r among n words, scores
    floor(1000 a n / (l r)) at its weakest cut. Phrases go where a longer one has at least ``absorb``
    percent of their count. Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. Texts without
    words and languages without frequent phrases give no rows; repeated rows count as often as they come.
    """
    phrases, totals = frequent_phrases(docs, min_count, max_words)
    text = F.array_join("words", " ")
    known = phrases.select("lang", text.alias("phrase"), "f")
    candidates = phrases.where(F.size("words") > 1).select("lang", text.alias("phrase"), "words", F.col("f").alias("a"))
    # What a longer phrase absorbs, one a word longer does too, as counts only fall with length.
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = candidates.where(F.size("words") > 2).select("lang", F.col("a").alias("longer"), inner.alias("inner"))
    longer = longer.select("lang", "longer", F.array_join("inner", " ").alias("phrase"))
    absorbed = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(absorbed, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * absorb, F.lit(True)))
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right")
    )
    sides = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    sides = sides.join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(totals, "lang")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    sides = sides.withColumn("above", F.lit(1000).cast("decimal(4,0)") * whole["a"] * whole["n"]).withColumn("below", whole["l"] * whole["r"])
    scored = sides.withColumn("score", F.expr("above div below"))
    weakest = F.min(F.struct("score", "k", "l", "r"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
