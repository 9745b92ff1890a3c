"""The corpus audits and the piece encoder against plain versions, with odd rows made up for the tests."""

import os
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from placetraits.llm import divergence, filter_audit, pieces

from ..conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, filter string"
ODD = [
    (9001, None, None, None, "clash"), (9002, "", "", "", None), (9003, " \t\n", "en", None, None), (9004, "A$ " * 4000, "en", "x", None),
    (9005, "same words here", "xx", "x", None), (9006, "same words here", "xx", "y", None), (9006, "same words here", "xx", "y", None),
    (9007, "▁▁ <s></s> <unk> <0x41> \x00 ²　漢字 😀  ", "xx", "y", None), (None, "no id", "xx", "y", None), (9008, "_{a} " * 300 + " " * 99, "en", "x", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text", "lang", "source", F.lit("clash").alias("filter"))
    return table.union(spark.createDataFrame(ODD, SCHEMA)).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "", r.lang or "", r.source or "") for r in docs.collect()]


def test_pieces_equal_the_library(spark, docs, rows):
    library = SentencePieceProcessor(model_file=MODEL)
    expected = Counter((i, tuple(library.encode(t)), library.decode(library.encode(t)) if t else "") for i, t, _, _ in rows)
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in pieces.encode_and_decode(docs, MODEL).collect()) == expected
    assert pieces.encode_and_decode(docs.limit(0), MODEL).count() == 0


def test_last_tokens_are_unique():
    encoder = pieces.piece_encoder(MODEL)
    for word in ("▁unbelievable", "aaaaaaa", "▁▁▁▁▁▁▁x", "漢字kanji", "Straßenbahn"):
        for end in range(1, len(word) + 1):
            assert encoder.tokens(word[:end]) == encoder.merged(word[:end])


def plain_audit(rows, labels):
    least = {}
    for i, text, _, _ in rows:
        least[text] = min(least.get(text, i), i)
    fails = {}
    for i, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)}
        found |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": least[text] < i}
        fails[i] = {f for f, failed in found.items() if failed}
    out = {}
    for part in {lang for _, _, lang, _ in rows}:
        own = [i for i, _, lang, _ in rows if lang == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                shapley[f] += len(removed)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                failing = sum(f in fails[i] for i in own)
                unique = sum(fails[i] == {f} for i in own)
                out[part, "".join(order), step] = (len(left), len(removed), failing - len(removed), unique, *lost, f)
        for key in [k for k in out if k[0] == part]:
            out[key] = (*out[key][:-1], shapley[out[key][-1]])
    return out


def test_filter_orders(spark, docs, rows):
    labels = spark.read.parquet(f"{data_dir('sf0.001')}/labels.parquet")
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    numbered = [(filter_audit.NO_ID if i is None else i, *rest) for i, *rest in rows]
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == plain_audit(numbered, known)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def plain_divergence(rows, min_docs, top):
    out = set()
    for lang in {r[2] for r in rows}:
        texts = [(s, Counter(t.lower() if t.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))) for _, text, g, s in rows if g == lang]
        found = Counter(t for _, c in texts for t in c)
        kept = {t for t, n in found.items() if n >= min_docs}
        counts = {s: Counter() for s, _ in texts}
        for s, c in texts:
            counts[s].update({t: n for t, n in c.items() if t in kept})

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}

        usual = shares(sum(counts.values(), Counter()))
        own = {s: shares(c) for s, c in counts.items()}
        for s in own:
            pair = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            term = [(usual[t] - own[s][t], t.encode(), t) for t in kept if counts[s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_divergence(docs, rows):
    for min_docs in (2, 30):
        got = [tuple(r) for r in divergence.source_divergence(docs, min_docs, top=7).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, min_docs, 7)
    assert divergence.source_divergence(docs.limit(0)).count() == 0
