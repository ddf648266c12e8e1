"""Byte-pair encoding and decoding with a published vocabulary.

The merges of a word are found with a segment tree over the ranks of its adjacent pairs:
the root holds the leftmost pair of lowest rank, and a merge changes three leaves, so a
word of n bytes takes O(n log n) however long it is.
"""

from __future__ import annotations

import copy
import functools
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corridorkit.llm.batches import with_text_columns

# Pieces of text whose encoding a Python worker remembers before it starts over.
REMEMBERED = 400_000
NEVER = 1 << 62
ID_LIST = pa.list_(pa.int32())


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Merges:
    """Merge rules of a vocabulary, applied to many words at a time."""

    def __init__(self, pairs: list[tuple[int, int, int]]) -> None:
        """``pairs``: left id, right id and merged id, by rising rank."""
        left, right, self.made = np.array(pairs, np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right, kind="stable")
        self.keys, self.ranks = (left << 32 | right)[order], order

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NEVER`` where it doesn't merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def apply(self, ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Each word after every merge: lowest rank first, the leftmost of equal ranks first.

        ``ids`` holds the words one after another, ``lengths`` the number of ids of each.
        """
        sizes = np.frexp(lengths - 1)[1]  # the powers of two that hold the words
        made, order = [pa.array([], ID_LIST)], []
        for k in np.unique(sizes):
            chosen = sizes == k
            order.append(np.flatnonzero(chosen))
            made.append(self._together(ids[np.repeat(chosen, lengths)], lengths[chosen], 1 << int(k)))
        return pa.concat_arrays(made).take(pa.array(np.argsort(np.concatenate(order)) if order else [], pa.int64()))

    def _together(self, flat: np.ndarray, lengths: np.ndarray, size: int) -> pa.ListArray:
        """Merge words of at most ``size`` ids in step, each with a segment tree of its own."""
        n, width = len(lengths), size + 2  # a free cell at either end
        ids, cells = np.full((n, width), -1, np.int64), np.arange(width)
        ids[(cells > 0) & (cells <= lengths[:, None])] = flat
        after = np.tile(np.arange(1, width + 1), n)
        before = np.tile(np.arange(-1, width - 1), n)
        tree = np.full((n, 2 * size), NEVER, np.int64)
        ranks = self.rank(ids[:, 1:-1], ids[:, 2:])
        tree[:, size:] = np.where(ranks < NEVER, ranks * size + np.arange(size), NEVER)
        for low in (size >> k for k in range(1, size.bit_length())):
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        ids, tree, live = ids.ravel(), tree.ravel(), np.arange(n)
        while len(live := live[tree[live * 2 * size + 1] < NEVER]):
            cell, root = live * width, live * 2 * size
            rank, at = np.divmod(tree[root + 1], size)
            at += 1
            gone = after[cell + at]
            ids[cell + at], ids[cell + gone] = self.made[rank], -1
            following, previous = after[cell + gone], before[cell + at]
            after[cell + at], before[cell + following] = following, at
            changed = np.stack([at, previous, gone])
            ranks = self.rank(ids[cell + changed[:2]], ids[cell + np.stack([following, at])])
            values = np.full(changed.shape, NEVER)
            values[:2] = np.where(ranks < NEVER, ranks * size + changed[:2] - 1, NEVER)
            # Before a word's first id stands a free cell; its leaf is written as the merged one's again.
            first = previous == 0
            changed[1, first], values[1, first] = at[first], values[0, first]
            node = size + changed - 1
            tree[root + node] = values
            for _ in range(size.bit_length() - 1):
                node >>= 1
                under = root + 2 * node
                tree[root + node] = np.minimum(tree[under], tree[under + 1])
        rows = ids.reshape(n, width)
        return lists(rows[rows >= 0], (rows >= 0).sum(axis=1))


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of ``counts`` values."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values.astype(np.int32))


def joined(parts: pa.ListArray, numbers: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """For each of ``counts`` so many of ``numbers``: the parts with these numbers as one list."""
    taken = parts.take(pa.array(numbers))
    ends = taken.offsets.to_numpy()[np.append(0, np.cumsum(counts)).astype(np.int64)]
    return pa.ListArray.from_arrays(ends, taken.values)


def numbering() -> defaultdict:
    """A mapping that numbers its keys from 0 as they are first looked up."""
    return defaultdict(count().__next__)


def lengths_of(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


class WordCodec:
    """Encoder and decoder for a tokenizer file whose words end in a marker.

    Supports what such files hold: NFC, white space folding and lower case as normalizers, a split
    pattern, byte letters, merges with a word-end suffix, and special tokens matched in the
    raw text.
    """

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("expected a lower-casing BPE tokenizer with word ends")
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters])
        self.last = np.array([vocab[x + end] for x in letters])
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        self.merges = Merges([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        tokens = {i: t for t, i in vocab.items()} | {x["id"]: x["content"] for x in spec["added_tokens"]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        # str.split also cuts at four separators that aren't white space.
        self.separators, self.spaces = re.compile("[\x1c-\x1f]").search, regex.compile(r"\P{White_Space}+").findall
        self.forget()

    def forget(self) -> None:
        """Start over with the special tokens as the only known pieces."""
        ids = list(self.special.values())
        self.known, self.learned = numbering(), pa.array([[i] for i in ids], ID_LIST)
        for i in ids:
            self.known[i]

    def pieces(self, text: str) -> list[str | int]:
        """A text as lower-cased pieces without white space, and ids of special tokens."""
        out: list[str | int] = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:  # a capital sigma becomes the plain small one wherever it stands
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += self.spaces(part) if self.separators(part) else part.split()
        return out

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces, in the order of their numbers; a piece may hold several words."""
        words, known = list(map(self.words, pieces)), numbering()
        numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64)
        raw = [w.encode() for w in known]
        letters, lengths = np.frombuffer(b"".join(raw), np.uint8), lengths_of(raw)
        ids, ends = self.inner[letters], np.cumsum(lengths) - 1
        ids[ends] = self.last[letters[ends]]
        made = joined(self.merges.apply(ids, lengths), numbers, lengths_of(words))
        self.learned = pa.concat_arrays([self.learned, made])

    def token_ids(self, texts: list[str]) -> pa.ListArray:
        """Ids of each whole text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split, before = list(map(self.pieces, texts)), len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        self.learn(list(islice(self.known, before, None)))
        return joined(self.learned, numbers, lengths_of(split))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each whole text as plain lists."""
        return self.token_ids(texts).to_pylist()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens of each text with a space between them, as files without a decoder define it."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


@functools.lru_cache(maxsize=2)
def codec(spec: str) -> WordCodec:
    """The codec of a tokenizer file's text, kept for later tasks of the same worker."""
    return WordCodec(spec)


def read_spec(path: str) -> str:
    """Text of a tokenizer file, read where the query is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the token ids of each text and the text they decode to, instead of the text.

    ``tokenizer`` is the path of the tokenizer file. A null or empty text has no ids and decodes to
    an empty text. Rows are independent: repeated rows give repeated results. Other columns stay,
    but for those that have the name of a new one.
    """
    fields = T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())])
    shared = df.sparkSession.sparkContext.broadcast(read_spec(tokenizer))  # a few MB, whatever the corpus

    def prepare() -> Callable[[list[str]], tuple[pa.Array, pa.Array]]:
        c = copy.copy(codec(shared.value))
        c.forget()  # what this copy learns goes with the task

        def both(texts: list[str]) -> tuple[pa.Array, pa.Array]:
            made = c.token_ids(texts)
            return made, c.decode(made)

        return both

    return with_text_columns(df, text, fields, prepare)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids and of the decoded text."""
    coded = encode(docs.select("doc_id", "text"), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
