"""What each document filter removes, in every order in which the filters can run.

One table of ids per filter lists the documents that fail it.  Anti joins with
these tables give the survivors of every set of filters, and semi joins give
what a further filter removes from them.  An order's counts at a step depend
only on the set of filters before it, so the 2^n sets serve all n! orders.

The joins move ids, never texts, and documents that fail no filter are only
counted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import Workspace

BLANKS = " \t\n\x0b\x0c\r"
#: What stands for a missing id; rows with equal ids share their failures.
NO_ID = -(1 << 63)


def word_counts(text: Column) -> Column:
    """The numbers of ``words`` between blanks and of ``distinct`` ones; the text is split once."""
    split = F.split(F.btrim(text, F.lit(BLANKS)), "[ \\t-\\r]+")
    counts = F.transform(F.array(split), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))
    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("distinct"))
    return F.when(F.btrim(text, F.lit(BLANKS)) == "", none).otherwise(counts[0])


def text_failures() -> dict[str, Column]:
    """Failure conditions on the columns ``text`` and ``counts`` (:func:`word_counts`), by filter."""
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.col("counts.words") < 100,
        "B": 100 * F.col("counts.distinct") < 80 * F.col("counts.words"),
        "C": 100 * capitals > 10 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def audit_filters(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column] | None = None, repeats: str = "E") -> DataFrame:
    """Counts per ``part`` (lang), ``filter_order`` and ``step`` for filters applied one after the other.

    ``failures`` maps one-letter names to conditions (default:
    :func:`text_failures`); the filter named ``repeats`` fails every text that
    a smaller ``doc_id`` has too.  Each row tells how many documents are left
    after the step (``kept``), were ``removed`` by it, fail its filter but were
    removed before (``redundant``), fail this filter alone (``unique_fails``),
    and, of the removed ones, how many are labelled good or toxic.
    ``shapley`` is what the filter removes, summed over all orders.

    A null text is empty and a null lang is the part ''.  Rows with the same id
    share their failures, and rows without an id count as having the same one.
    An unlabelled document is neither good nor toxic.  An empty table gives no
    rows.
    """
    failures = text_failures() if failures is None else failures
    names = sorted([*failures, repeats])
    work = Workspace(docs.sparkSession, "filter-audit")
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failed = F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in failures.items()]), F.isnotnull)
    checked = work.store(
        texts.withColumn("counts", word_counts(F.col("text"))).select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed")),
        "checked",
    )
    firsts = checked.groupBy("digest").agg(F.min("id").alias("id"))
    repeated = checked.select("id").join(firsts, "id", "left_anti").select(F.lit(repeats).alias("filter"), "id")
    failing = checked.select(F.explode("failed").alias("filter"), "id").union(repeated).distinct()
    failing.write.partitionBy("filter").parquet(f"{work.folder}/failing")
    failing = work.spark.read.schema("id long, filter string").parquet(f"{work.folder}/failing")

    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = checked.select("id", "part").join(marks, "id", "left").withColumn("before", F.lit(""))
    alive = [work.store(rows.join(failing, "id", "left_semi"), "before-none")]
    for name in names:
        left = reduce(DataFrame.union, alive).join(failing.filter(F.col("filter") == name), "id", "left_anti")
        alive.append(work.store(left.withColumn("before", F.concat("before", F.lit(name))), f"before-{name}"))
    survivors = reduce(DataFrame.union, alive)

    def count(condition: str) -> Column:
        return F.count(F.when(F.col(condition), 1))

    removals = [
        survivors.filter(~F.contains("before", F.lit(name)))
        .join(failing.filter(F.col("filter") == name), "id", "left_semi")
        .groupBy("part", "before")
        .agg(F.count(F.lit(1)).alias("removed"), count("good").alias("good_lost"), count("toxic").alias("toxic_lost"))
        .withColumn("filter", F.lit(name))
        for name in names
    ]
    removals = reduce(DataFrame.unionByName, removals)
    clean = checked.select("id", "part").join(failing, "id", "left_anti").groupBy("part").agg(F.count(F.lit(1)).alias("clean"))
    left = survivors.groupBy("part", "before").agg(F.count(F.lit(1)).alias("alive"))
    return _by_order(checked.select("part").distinct(), clean, left, removals, names)


def _by_order(parts: DataFrame, clean: DataFrame, left: DataFrame, removals: DataFrame, names: list[str]) -> DataFrame:
    """Lays the counts of the sets of filters out by order and step; all tables are small."""
    sets = ["".join(s) for n in range(len(names)) for s in combinations(names, n)]
    every = parts.withColumn("before", F.explode(F.lit(sets)))
    every = every.withColumn("filter", F.explode(F.filter(F.lit(names), lambda name: ~F.contains("before", name))))
    counts = every.join(clean, "part", "left").join(left, ["part", "before"], "left").join(removals, ["part", "before", "filter"], "left").fillna(0)
    orders = [
        ("".join(order), k + 1, "".join(sorted(order[:k])), name) for order in permutations(names) for k, name in enumerate(order)
    ]
    orders = parts.sparkSession.createDataFrame(orders, "filter_order string, step int, before string, filter string")
    same = Window.partitionBy("part", "filter")

    def removed_after(n: int) -> Column:
        return F.max(F.when(F.length("before") == n, F.col("removed"))).over(same)

    return counts.join(F.broadcast(orders), ["before", "filter"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("clean") + F.col("alive") - F.col("removed")).alias("kept"),
        "removed",
        (removed_after(0) - F.col("removed")).alias("redundant"),
        removed_after(len(names) - 1).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(same).alias("shapley"),
    )
