"""Finding benchmark items in documents, also with other numbers, names or units.

Texts are reduced to templates: words in lower case, and typed placeholders
for numbers, names and units.  Documents and items that share a window of
template tokens are laid over each other and compared token by token.  What
stands in the placeholders must correspond: one value of the item always has
the same counterpart in the document, and the other way round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import Workspace, broadcast_if_small

#: Tokens in a window, by the least number of tokens of the items that it serves.
WINDOWS = {9: 4, 15: 7}
#: Items below the least of ``WINDOWS`` are looked up whole; those with fewer tokens than this say nothing.
LEAST_TOKENS = 5
#: Share of an item's tokens that must be found in place; a short item must be there whole.
SHARE = 0.6
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "mph", "kmh", "miles", "feet", "inches", "pounds", "percent", "dollars", "euros", "hours", "minutes", "seconds", "days", "weeks", "months", "years")
#: A name is a run of capitalised words inside a sentence; its token starts with the space before it.
#: Groups repeat possessively (``*+``): otherwise a run of some thousand words or numbers overflows the stack, which ends the executor.
TOKEN = r"(?<=[\p{Ll}\p{N},;:]) \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)*+|\p{N}+(?:[.,:]\p{N}+)*+|[\p{L}\p{M}]+"


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def template_token(token: Column) -> Column:
    """A word in lower case, or the placeholder of its type."""
    first = F.substr(token, F.lit(1), F.lit(1))
    return F.when(first == " ", "<name>").when(first.between("0", "9"), "<number>").when(token.isin(*UNITS), "<unit>").otherwise(F.lower(token))


def _width(size: Column) -> Column:
    """Tokens in a window of an item of ``size`` tokens."""
    width = size
    for least, tokens in WINDOWS.items():
        width = F.when(size >= least, tokens).otherwise(width)
    return width


def _windows(width: int) -> Column:
    """(at, window) for every hashed window of the column ``template``."""
    template = F.col("template")  # a column, or every window would find the tokens again
    last = F.size(template) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(template, at + 1, F.lit(width))).alias("window")))


def _distinct(pairs: Column, side: str | None = None) -> Column:
    return F.size(F.array_distinct(F.transform(pairs, lambda p: p[side]) if side else pairs))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a text of ``docs`` and an item of ``benchmark`` (item_id, text) that it holds.

    Returns ``text_hash`` (``xxhash64`` of the text), ``item_id`` and ``share``,
    the part of the item found in place.  Every window of a document is looked up
    among those of the items, so a few unchanged tokens in a row are enough
    wherever they stand: 7, or 4 for items under 15 tokens.  Items of 5 to 8
    tokens must stand in the document whole.  Shorter ones are left out, as are
    null and empty texts.  Equal texts count once, equal items each.
    """
    work = Workspace(docs.sparkSession, "leaks")
    items = benchmark.select("item_id", tokens(F.col("text")).alias("item")).filter(F.size("item") >= LEAST_TOKENS)
    items = work.store(items.withColumn("width", _width(F.size("item"))), "items")
    widths = [row["width"] for row in items.select("width").distinct().orderBy("width").collect()] or [min(WINDOWS.values())]
    templates = items.select("item_id", "width", F.transform("item", template_token).alias("template"))
    in_items = reduce(DataFrame.union, [templates.filter(F.col("width") == w).select("item_id", F.inline(_windows(w))) for w in widths])
    in_items = in_items.select("item_id", F.col("at").alias("item_at"), "window")
    in_items = broadcast_if_small(work.store(in_items, "windows"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").filter("text is not null")
    templates = texts.select("text_hash", F.transform(tokens(F.col("text")), template_token).alias("template"))
    in_docs = templates.select("text_hash", F.inline(F.concat(*map(_windows, widths))))
    placed = in_docs.join(in_items, "window").select("text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    placed = work.store(placed, "placed")

    held = texts.join(broadcast_if_small(placed.select("text_hash").distinct()), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    laid = held.withColumn("tokens", tokens(F.col("text"))).drop("text").join(placed, "text_hash").join(broadcast_if_small(items), "item_id")
    beside = F.transform(
        "item", lambda own, k: F.struct(own.alias("own"), F.when(F.col("shift") + k >= 0, F.get("tokens", F.col("shift") + k)).alias("other"))
    )
    same = F.filter(beside, lambda p: template_token(p["own"]) == template_token(p["other"]))
    slots = F.filter("same", lambda p: F.substr(template_token(p["own"]), F.lit(1), F.lit(1)) == "<")
    matched = laid.select("text_hash", "item_id", F.size("item").alias("n"), same.alias("same")).withColumn("slots", slots)
    consistent = (_distinct(F.col("slots")) == _distinct(F.col("slots"), "own")) & (_distinct(F.col("slots")) == _distinct(F.col("slots"), "other"))
    share = F.size("same") / F.col("n")
    enough = share >= F.when(F.col("n") < min(WINDOWS), 1.0).otherwise(SHARE)
    return work.store(matched.filter(consistent & enough).groupBy("text_hash", "item_id").agg(F.max(share).alias("share")), "found")


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for every document that holds a benchmark item."""
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return hashed.join(broadcast_if_small(find_leaks(docs, benchmark)), "text_hash").select("doc_id", "item_id", "share")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaked = broadcast_if_small(find_leaks(docs, benchmark).select(F.col("text_hash").alias("__text_hash")))
    return docs.join(leaked, F.xxhash64(docs["text"]) == F.col("__text_hash"), "left_anti")
