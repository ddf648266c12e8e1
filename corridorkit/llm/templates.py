"""Benchmark items in documents, also when asked again with other numbers, names or units.

Texts become templates: capitalized words, numbers and the units after them turn into typed
placeholders. Windows of template words are joined by hash, and a match holds where the same
name, number or unit of an item is always the same one in the document and the other way
round. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorkit.llm.shared import stored
from corridorkit.session import bounded_broadcast

WINDOW = 6
LEAST_SHARE = 0.4
PLAIN = 2  # form of an item without placeholders; 0 is its template as written, 1 that of its small letters

UNITS = (
    "mm|cm|km|metres?|meters?|miles?|inch(?:es)?|feet|foot|yards?|mg|kg|grams?|kilograms?|tons?|tonnes?|ounces?|pounds?"
    "|ml|cl|litres?|liters?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|mph|kmh|percent|degrees?"
    "|dollars?|cents?|euros?|volts?|watts?|amps?|joules?|hertz|bytes?|kb|mb|gb|tb"
)
NUMBER = "[0-9]++(?:[.,][0-9]++)*+"  # possessive, as Java's regex engine would recurse once for each joined number
NAME = r"\p{Lu}\p{Ll}+"
# The words that a template has, as they stand in the text.
RAW_WORDS = rf"{NUMBER}|{NAME}|(?:(?!{NAME})[\p{{L}}\p{{M}}])+"


def template_words(text: Column) -> Column:
    """Words of a template: 1 for a number, 2 for its unit, 3 for a name, else the word in small letters.

    A name is a capital followed by small letters; words all in capitals are ordinary ones.
    """
    counted = F.regexp_replace(text, NUMBER, " 1 ")
    # From the start of what stands between two letters, so that long rows of numbers are read once.
    measured = F.regexp_replace(counted, rf"(?<!\P{{L}})([^\p{{L}}1]*+1\P{{L}}*+)(?:{UNITS})(?!\p{{L}})", "$1 2 ")
    named = F.regexp_replace(measured, NAME, " 3 ")
    return F.array_remove(F.split(F.lower(named), r"[^\p{L}\p{M}1-3]+"), "")


def plain_words(text: Column) -> Column:
    """Words and numbers as they stand, in small letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"{NUMBER}|[\p{{L}}\p{{M}}]++"), F.lit(0))


def window_hashes(words: Column, size: Column, plain: Column) -> Column:
    """Hash of each run of ``size`` words; shorter texts have none. Plain words never equal those of a template."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(plain, F.slice(words, i, size))))


def item_windows(items: DataFrame) -> DataFrame:
    """Windows of the benchmark with their form, their place and the words that stand there.

    An item counts as written, in small letters and as plain words. Template windows in which over
    half the words are placeholders fit anything and are left out. Plain windows are all there; an
    item of fewer than ``WINDOW`` words is one.
    """
    texts = items.select("item_id", F.posexplode(F.array_distinct(F.array("text", F.lower("text")))).alias("form", "text"))
    raw = F.regexp_extract_all("text", F.lit(RAW_WORDS), F.lit(0))
    templates = texts.select("item_id", "form", F.lit(WINDOW).alias("size"), template_words(F.col("text")).alias("words"), raw.alias("raw"))
    whole = items.select("item_id", F.lit(PLAIN).alias("form"), plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    words = templates.unionByName(whole.select("item_id", "form", F.least(F.lit(WINDOW), F.size("words")).alias("size"), "words", F.col("words").alias("raw")))
    is_plain = F.col("form") == PLAIN
    placed = words.select("*", F.posexplode(window_hashes(F.col("words"), F.col("size"), is_plain)).alias("at", "window"))
    slots = F.size(F.filter(F.slice("words", F.col("at") + 1, WINDOW), lambda w: w.isin("1", "2", "3")))
    return placed.where(is_plain | (slots <= WINDOW // 2)).select("item_id", "form", "size", "window", "at", F.slice("raw", F.col("at") + 1, WINDOW).alias("item_words"))


def share_found(found: Column, places: Column) -> Column:
    """Largest share of an item's places that is found as written, in small letters too, or as plain words too.

    ``found``: form and place of each window; ``places``: how many places there are up to each form.
    """

    def covered(form: int) -> Column:
        return F.size(F.array_distinct(F.transform(F.filter(found, lambda h: h["form"] <= form), lambda h: h["at"])))

    return F.greatest(*(F.try_divide(covered(form), places[form]) for form in range(PLAIN + 1)))


def conflicts(pairs: Column) -> Column:
    """Pairs of words, those of an item and those of a document, that don't match one to one."""
    distinct = F.array_distinct(pairs)
    one_to_one = (F.size(distinct) == F.size(F.array_distinct(F.transform(distinct, lambda p: p["item"])))) & (
        F.size(distinct) == F.size(F.array_distinct(F.transform(distinct, lambda p: p["document"])))
    )
    odd = F.filter(distinct, lambda p: F.exists(distinct, lambda q: (p["item"] == q["item"]) != (p["document"] == q["document"])))
    return F.when(one_to_one, F.filter(distinct, lambda p: F.lit(False))).otherwise(odd)


def benchmark_leaks(documents: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold an item: ``doc_id``, ``item_id`` and the ``share`` of its windows found.

    Windows at one distance between item and document are one copy, in which names, numbers and
    units must agree one to one; a window with one that doesn't is left out, unless it is the same
    word for word. Plain words count wherever they stand. An item is held if at least
    ``least_share`` of its places are found. One of fewer than ``WINDOW`` words is held where all of
    them stand in a row, so a benchmark of single words finds them in ordinary prose too. Null and
    empty texts hold nothing. Equal texts are judged once; repeated rows are returned as one.
    """
    windows = stored(item_windows(items.select("item_id", "text").where("text is not null").distinct()), "item-windows")
    places = windows.groupBy("item_id").agg(F.array(*(F.count_distinct(F.when(F.col("form") <= form, F.col("at"))) for form in range(PLAIN + 1))).alias("places"))
    sizes = sorted(r["size"] for r in windows.where(F.col("form") == PLAIN).select("size").distinct().collect())  # WINDOW at most
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("text is not null")
    words = texts.select("text_key", template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("plain"))
    hashes = [window_hashes(F.col("template"), F.lit(WINDOW), F.lit(False)), *(window_hashes(F.col("plain"), F.lit(size), F.lit(True)) for size in sizes)]
    placed = words.select("text_key", F.explode(F.array(*hashes)).alias("windows")).select("text_key", F.posexplode("windows").alias("found_at", "window"))
    known = windows.select("window", "item_id", "form", "at")
    # Where plain words stand doesn't matter.
    hit = F.struct(F.when(F.col("form") < PLAIN, F.col("found_at")).alias("found_at"), "form", "at")
    hits = placed.join(bounded_broadcast(known), "window").groupBy("text_key", "item_id").agg(F.collect_set(hit).alias("hits"))
    # What could reach the share at most; only these texts are read again.
    hits = stored(hits.join(bounded_broadcast(places), "item_id").where(share_found(F.col("hits"), F.col("places")) >= least_share), "template-hits")

    raw = F.regexp_extract_all("text", F.lit(RAW_WORDS), F.lit(0))
    templated = hits.withColumn("hits", F.filter("hits", lambda h: h["form"] < PLAIN)).where(F.size("hits") > 0)
    suspects = texts.join(bounded_broadcast(templated.select("text_key")), "text_key", "left_semi").groupBy("text_key").agg(F.min("text").alias("text"))
    suspects = suspects.select("text_key", raw.alias("raw")).join(templated, "text_key")
    copies = suspects.select("text_key", "item_id", "raw", F.inline("hits")).select(
        "text_key", "item_id", "form", "at", (F.col("found_at") - F.col("at")).alias("distance"), F.slice("raw", F.col("found_at") + 1, WINDOW).alias("found_words")
    )
    spelled = windows.where(F.col("form") < PLAIN).select("item_id", "form", "at", "item_words")
    both = F.zip_with("item_words", "found_words", lambda a, b: F.struct(a.alias("item"), b.alias("document")))
    slot = F.filter(both, lambda p: p["item"].rlike(rf"^[0-9]|^{NAME}$|^(?:{UNITS})$") | (F.lower(p["item"]) != F.lower(p["document"])))
    agreeing = (
        copies.join(bounded_broadcast(spelled), ["item_id", "form", "at"])
        .select("text_key", "item_id", "form", "distance", "at", slot.alias("slots"))
        .groupBy("text_key", "item_id", "form", "distance")
        .agg(F.collect_set(F.struct("at", "slots")).alias("windows"))
        .withColumn("conflicts", conflicts(F.flatten(F.transform("windows", lambda w: w["slots"]))))
        .select("text_key", "item_id", "form", "conflicts", F.inline("windows"))
        .where(~F.arrays_overlap("slots", "conflicts") | F.forall("slots", lambda p: F.lower(p["item"]) == F.lower(p["document"])))
        .select("text_key", "item_id", "form", "at")
    )
    plain = hits.select("text_key", "item_id", F.inline("hits")).where(F.col("form") == PLAIN).select("text_key", "item_id", "form", "at")
    held = (
        agreeing.unionByName(plain).groupBy("text_key", "item_id").agg(F.collect_set(F.struct("form", "at")).alias("found"))
        .join(bounded_broadcast(places), "item_id")
        .select("text_key", "item_id", share_found(F.col("found"), F.col("places")).alias("share")).where(F.col("share") >= least_share)
    )
    return texts.select("doc_id", "text_key").join(held, "text_key").select("doc_id", "item_id", "share").distinct()


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` but for those that hold a benchmark item; a null id is judged like any other."""
    found = stored(benchmark_leaks(documents, items).select(F.col("doc_id").alias("leaked")).distinct(), "leaked-documents")
    return documents.join(bounded_broadcast(found), F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti")
