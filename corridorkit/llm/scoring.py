"""Probability of documents under a byte model and a word model counted over the whole corpus.

Documents are worked on in blocks. A block asks for each of its distinct words and grams once,
the answers are joined from tables spread over all tasks, and the block is scored with them, so
neither model has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorkit.llm.contexts import DEPTH, END, HALF, TOP, Decisions, grams_of, log_kt
from corridorkit.llm.shared import stored

BLOCK_BYTES = 16 << 20  # text scored with one set of answers
CHUNK_BYTES = 2 << 20
ASKED = "block long, word binary, gram long, seen long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def chunks(lines: list[bytes]) -> Iterator[list[bytes]]:
    """``lines`` in runs of about ``CHUNK_BYTES``."""
    run, size = [], 0
    for line in lines:
        run.append(line)
        size += len(line) + DEPTH
        if size >= CHUNK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def lines_of(texts: list[str | None]) -> list[bytes]:
    """Words of each text in small letters with a space between them; a null text has none."""
    return [b" ".join((t or "").encode().lower().split()) for t in texts]


def tokens_of(lines: list[bytes]) -> pa.ListArray:
    """Words of each line, then one end."""
    return pc.split_pattern(pa.array([line + b" " + END if line else END for line in lines], pa.binary()), b" ")


def tally(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of ``lines`` and their counts."""
    parts = [np.unique(grams_of(run)[0], return_counts=True) for run in chunks(lines)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def asked_by(block: pa.Table) -> pa.Table:
    """Distinct words and grams of one block, with their counts in its training documents."""
    held, lines = block.column("held_out").to_pylist(), lines_of(block.column("text").to_pylist())
    training, rest = [x for x, h in zip(lines, held) if not h], [x for x, h in zip(lines, held) if h]
    (known, counts), (other, _) = tally(training), tally(rest)
    other = np.setdiff1d(other, known, assume_unique=True)
    uses, new = (pa.chunked_array([tokens_of(run).flatten() for run in chunks(x)], pa.binary()) for x in (training, rest))
    (words, uses), new = pc.value_counts(uses).flatten(), pc.unique(new)
    new = new.filter(pc.invert(pc.is_in(new, value_set=words)))
    number = block.column("block")[0].as_py()
    grams = np.concatenate([known, other]).view(np.int64)
    blank = len(words) + len(new), len(grams)
    return pa.table({
        "block": pa.array(np.full(sum(blank), number)),
        "word": pa.concat_arrays([words, new, pa.nulls(blank[1], pa.binary())]),
        "gram": pa.concat_arrays([pa.nulls(blank[0], pa.int64()), pa.array(grams)]),
        "seen": pa.array(np.concatenate([uses, np.zeros(len(new), np.int64), counts, np.zeros(len(other), np.int64)])),
    })


def subtrees(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Block and gram of every row of a task; the distinct training grams among them with their counts."""
    parts = [[c.to_numpy() for c in batch.columns] for batch in batches] or [[np.zeros(0, np.int64)] * 3]
    block, asked, seen = map(np.concatenate, zip(*parts))
    asked = asked.view(np.uint64)
    grams, where = np.unique(asked[seen > 0], return_inverse=True)
    return block, asked, grams, np.bincount(where, seen[seen > 0], len(grams)).astype(np.int64)


def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The decisions of each subtree's root, for the depths above."""
    *_, grams, counts = subtrees(batches)
    for bit in range(8 if len(grams) else 0):
        made = Decisions(bit, TOP)
        made.count(grams, counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(made.keys[TOP]), bit)), *(pa.array(x[TOP].view(np.int64) if x is made.keys else x[TOP]) for x in (made.keys, made.zeros, made.ones, made.weighted))],
            names=["bit", "node", "zeros", "ones", "weighted"],
        )


class Crown:
    """The contexts of 0 and 1 bytes: at most 257 x 255 decisions, whatever the corpus."""

    def __init__(self, roots: DataFrame) -> None:
        shorter = F.shiftleft(F.shiftright("node", 16), 8).bitwiseOR(F.col("node").bitwiseAND(255))
        rows = roots.groupBy("bit", shorter.alias("node")).agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).orderBy("bit", "node").toPandas()
        self.nodes, self.passed, self.left = {}, {}, {}
        self.bits = []
        for bit in range(8):
            own, made = rows[rows.bit == bit], Decisions(bit, 0)
            keys, zeros, ones, below = (own[c].to_numpy() for c in ("node", "zeros", "ones", "weighted"))
            keys = keys.astype(np.uint64)
            weighted = np.logaddexp(log_kt(zeros, ones), below) + HALF
            top, where = np.unique(keys & np.uint64(255), return_inverse=True)
            z, o, b = (np.bincount(where, x, len(top)) for x in (zeros, ones, weighted))
            z, o = z.astype(np.int64), o.astype(np.int64)
            stop = np.exp(log_kt(z, o) + HALF - np.logaddexp(log_kt(z, o), b) - HALF)
            chance = (o + 0.5) / (z + o + 1)
            passed, left = (stop * chance)[where], (1 - stop)[where]
            own_chance, own_stop = (ones + 0.5) / (zeros + ones + 1), np.exp(log_kt(zeros, ones) + HALF - weighted)
            self.bits.append((top, chance, keys, passed + left * own_chance, passed + left * own_stop * own_chance, left * (1 - own_stop)))

    def below(self, bit: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the crown passes to the subtree roots ``keys``: its share of the mixture, and the weight left."""
        *_, nodes, _, passed, left = self.bits[bit]
        at = np.searchsorted(nodes, keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255))
        return passed[at], left[at]

    def chance(self, decisions: Decisions, grams: np.ndarray) -> np.ndarray:
        """Chance of a one for each gram by its contexts of 1 byte or none; a half where nothing is known."""
        top, top_chance, nodes, chance, *_ = self.bits[decisions.bit]
        found = np.full(len(grams), 0.5)
        for known, values, depth in ((top, top_chance, 0), (nodes, chance, 1)):
            if len(known):
                wanted = decisions.key(grams, depth)
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                found = np.where(known[at] == wanted, values[at], found)
        return found


def document_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each whole text under both models, learned where ``held_out`` is false.

    A text is its words in small letters (A-Z) and one end; a null or empty one is just an end.
    ``base_score`` adds one to each word's count; ``score`` is the byte model's, for the words with a
    space between them and the end, and ``bits_per_byte`` its code length for each byte of these.
    The byte model looks ``DEPTH`` bytes back and no further. Repeated rows count, and are scored, as
    often as they come.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"), block.alias("block"))
    asked = stored(rows.groupBy("block").applyInArrow(asked_by, ASKED), "asked")

    # A word's group has a row for each block at most.
    same = Window.partitionBy("word")
    words = asked.where("word is not null").select("block", "word", F.sum("seen").over(same).alias("seen"), (F.min("block").over(same) == F.col("block")).alias("once"))
    words = stored(words, "words")
    total, distinct = words.where("once").agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()

    grams = asked.where("gram is not null").select("block", "gram", "seen")
    nearest = F.shiftrightunsigned("gram", 8 * (DEPTH + 1 - TOP))
    crown = Crown(stored(grams.where("seen > 0").repartition(nearest).mapInArrow(weigh, "bit long, node long, zeros long, ones long, weighted double"), "roots"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, asked, known, counts = subtrees(batches)
        wanted, where = np.unique(asked, return_inverse=True)
        value = np.zeros(len(wanted))
        for bit in range(8):
            made = Decisions(bit, TOP)
            if len(known):
                made.count(known, counts)
                made.mix(*crown.below(bit, made.keys[TOP]))
            value += np.log10(made.chance(wanted, crown.chance(made, wanted)))
        for number in np.unique(block):  # one compact row for each block
            own = block == number
            found = [pa.array([x[own].tobytes()], pa.binary()) for x in (asked, value[where])]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *found], names=["block", "grams", "values"])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = answers.filter(answers.column("word").is_valid())
        model = answers.filter(answers.column("grams").is_valid())
        keys, values = (np.frombuffer(b"".join(model.column(c).to_pylist()), t) for c, t in (("grams", np.uint64), ("values", np.float64)))
        words, uses = own.column("word"), own.column("seen").to_numpy()
        parts = []
        for run in chunks(lines_of(block.column("text").to_pylist())):
            tokens = tokens_of(run)
            counts = uses[pc.index_in(tokens.flatten(), value_set=words)]
            starts = tokens.offsets.to_numpy()[:-1]
            known, base = np.add.reduceat(counts > 0, starts, dtype=np.int64), np.add.reduceat(np.log10((counts + 1) / (total + distinct + 1)), starts)
            found, sizes = grams_of(run)
            scores = np.add.reduceat(values[pc.index_in(pa.array(found), value_set=pa.array(keys))], np.cumsum(sizes) - sizes)
            parts.append((np.diff(tokens.offsets).astype(np.int64), known, np.full(len(run), total), base, scores, -scores * np.log2(10) / sizes))
        columns = [block.column("doc_id"), block.column("held_out"), *map(np.concatenate, zip(*parts))]
        return pa.table(columns, names=[x.split()[0] for x in SCORES.split(", ")])

    weighted = grams.repartition(nearest).mapInArrow(answer, "block long, grams binary, values binary")
    answers = words.select("block", "word", "seen").unionByName(weighted, allowMissingColumns=True)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
