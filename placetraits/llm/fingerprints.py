"""Document fingerprints: hash trees over sections, paragraphs and phrases.

A paragraph is a line.  A section ends after a paragraph whose own hash says
so, about one in four, so an inserted paragraph changes only its section.  The
root hash covers the whole text: equal roots mean equal texts.  Below it stand
short hashes of the phrases, in the shape of the tree, which tell how alike two
texts are and which paragraphs differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import STEP, WordHashes, mixed

#: One word in so many ends a phrase, whatever stands around it.
PHRASE_WORDS = 6
ROOT_DIGITS = 64
HASH = r"[0-9a-f]{8}"


def hash_tree(text: str | None, hashes: WordHashes) -> str:
    """The root hash, then the phrase hashes; ``.`` ends a paragraph and ``/`` a section."""
    lines = (text or "").split("\n")
    digests = [sha256(line.encode()).digest() for line in lines]
    section, sections = [], []
    for digest in digests:
        section.append(digest)
        if digest[-1] < 64:
            sections.append(sha256(b"".join(section)).digest())
            section = []
    sections.append(sha256(b"".join(section)).digest())
    root = sha256(b"".join(sections)).hexdigest()

    counts = [line.count(" ") + 1 for line in lines]
    words = hashes.of((text or "").replace("\n", " ").split(" "))
    line_ends = np.cumsum(counts)
    ends = np.union1d(np.flatnonzero(words % np.uint64(PHRASE_WORDS) == 0) + 1, line_ends)
    starts = np.concatenate(([0], ends[:-1]))
    place = np.arange(len(words)) - np.repeat(starts, ends - starts)
    phrases = np.add.reduceat(mixed(words + place.astype(np.uint64) * STEP), starts)
    digits = (phrases >> np.uint64(32)).astype(">u4").tobytes().hex()
    cuts = [0, *(8 * (np.searchsorted(ends, line_ends) + 1)).tolist()]
    marks = ("/" if d[-1] < 64 else "." for d in digests)
    return root + "".join([digits[a:b] + mark for (a, b), mark in zip(pairwise(cuts), marks, strict=True)])


def fingerprint(text: Column) -> Column:
    """The hash tree of a text; a null text has that of an empty one."""

    @F.pandas_udf("string")
    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([hash_tree(t, hashes) for t in texts], dtype=object)

    return trees(text)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, how many phrases two fingerprints share: 1 for equal texts, about 0.5 if half was replaced."""

    def share(pair: Column) -> Column:
        return 2 * F.size(F.array_intersect(pair["a"], pair["b"])) / F.greatest(F.size(pair["a"]) + F.size(pair["b"]), F.lit(1))

    phrases = lambda c: F.array_distinct(F.regexp_extract_all(F.substr(c, F.lit(ROOT_DIGITS + 1)), F.lit(HASH), F.lit(0)))
    # A lambda's argument is computed once, however often it is used.
    shared = F.transform(F.array(F.struct(phrases(a).alias("a"), phrases(b).alias("b"))), share)[0]
    return F.when(F.left(a, F.lit(ROOT_DIGITS)) == F.left(b, F.lit(ROOT_DIGITS)), 1.0).otherwise(shared)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the first text's paragraphs that the second lacks.

    Sections that both texts have are skipped whole.  Paragraphs that repeat
    count at their first place.
    """
    tree = lambda c: F.substr(c, F.lit(ROOT_DIGITS + 1))
    paragraphs = lambda sections: F.flatten(F.transform(sections, lambda s: F.split(s, r"\.")))
    sections = lambda c: F.split(tree(c), "/")
    differing = F.array_except(paragraphs(F.array_except(sections(a), sections(b))), paragraphs(sections(b)))
    places = F.transform(F.filter(differing, lambda p: p != ""), lambda p: (F.array_position(F.split(tree(a), "[./]"), p) - 1).cast("int"))
    return F.array_sort(places)
