"""Token totals of a corpus for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable

import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corridorkit.llm.batches import with_text_columns
from corridorkit.llm.bpe import read_spec
from corridorkit.llm.shared import stored

# How byte-level rank files cut a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}+")
BLOCK = 1024  # lengths summed in one window


@functools.lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoder of a rank file's text."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def token_count(encoder: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of ``text``.

    The pattern makes one piece of white space up to its last character, which goes with what follows. Very long
    pieces of this kind overflow the encoder's stack, so they are cut out here and merged by themselves.
    """
    total = at = 0
    for gap in LONG_SPACE.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        total += len(encoder.encode_ordinary(text[at : gap.start()])) + space_tokens(encoder, text[gap.start() : end])
        at = end
    return total + len(encoder.encode_ordinary(text[at:]))


def space_tokens(encoder: tiktoken.Encoding, piece: str) -> int:
    """Number of tokens of a piece that is all white space."""
    return len(encoder._encode_single_piece(piece))


def with_token_counts(df: DataFrame, ranks: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``df`` with the token count of each whole text instead of the text; ``ranks``: path of a rank file.

    A null or empty text has 0 tokens. The strings of special tokens count as plain text.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_spec(ranks))  # a few MB, whatever the corpus

    def prepare() -> Callable[[list[str]], tuple[list[int]]]:
        encoder = encoding(shared.value)
        return lambda texts: ([token_count(encoder, x) for x in texts],)

    return with_text_columns(df, text, T.StructType([T.StructField(name, T.LongType())]), prepare)


def length_histogram(df: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Number of rows of each ``length``; null lengths are left out."""
    return df.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("length")).agg(F.count("*").alias("documents"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """For each ``length`` of a histogram, what a context limit of that many tokens gives.

    Per length: documents and tokens of that length; documents and tokens of at least that length;
    ``truncated_tokens``, what is left if every document is cut to that length; and ``share``, the
    part of documents that fit, by which quantiles are read off. An empty histogram gives no rows.
    """
    counted = histogram.withColumn("tokens", F.col("length") * F.col("documents")).withColumn("block", F.floor(F.col("length") / BLOCK))
    longer = Window.partitionBy("block").orderBy(F.desc("length"))
    # One row for each 1,024 lengths: few, as they end at the longest document.
    later = Window.orderBy(F.desc("block"))
    blocks = counted.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select(
        "block",
        (F.sum("d").over(later) - F.col("d")).alias("documents_after"),
        (F.sum("t").over(later) - F.col("t")).alias("tokens_after"),
        F.sum("d").over(Window.partitionBy()).alias("all_documents"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"),
    )
    documents, tokens = F.col("documents_from"), F.col("tokens_from")
    return (
        counted.withColumn("documents_from", F.sum("documents").over(longer))
        .withColumn("tokens_from", F.sum("tokens").over(longer))
        .join(blocks, "block")
        .withColumn("documents_from", documents + F.col("documents_after"))
        .withColumn("tokens_from", tokens + F.col("tokens_after"))
        .select(
            "length", "documents", "tokens", "documents_from", "tokens_from",
            (F.col("all_tokens") - tokens + F.col("length") * documents).alias("truncated_tokens"),
            ((F.col("all_documents") - documents + F.col("documents")) / F.col("all_documents")).alias("share"),
        )
    )


def truncated_total(totals: DataFrame, limit: Column | int) -> DataFrame:
    """One row: ``tokens`` left if every document is cut to ``limit`` tokens, for any limit."""
    above = F.col("length") >= limit
    return totals.agg(
        F.coalesce(F.sum(F.when(~above, F.col("tokens"))), F.lit(0)).alias("short"),
        F.coalesce(F.sum(F.when(above, F.col("documents"))), F.lit(0)).alias("long"),
    ).select((F.col("short") + F.col("long") * limit).alias("tokens"))


def token_limits(docs: DataFrame, ranks: str) -> DataFrame:
    """Totals of a corpus for every context limit that some document reaches exactly."""
    return limit_totals(stored(length_histogram(with_token_counts(docs.select("text"), ranks)), "lengths"))
