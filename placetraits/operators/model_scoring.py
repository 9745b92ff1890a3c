"""Scoring bundled content with a caller-supplied personality model.

``score_with`` runs the model on the executors with ``mapInPandas``: the model
is built once per partition, gets each user's content items (newest first) and
returns a score tree shaped like a scoring-service reply.  Its output has the
columns of a table of recorded replies (screen_name, requested_at,
http_status, body), so every job that reads replies reads it unchanged.  A
model error becomes a 500 reply for that user and never fails the job.

Task retries run the model again, so callers should store the replies before
using them twice.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..config import TRAIT_ORDER
from ..session import ship_package

REPLIES = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def score_tree(traits: dict[str, list[tuple[str, float]]]) -> dict:
    """A reply body: root -> category -> group -> traits -> facets."""
    nodes = []
    for trait, facets in traits.items():
        children = [
            {"id": name, "name": name, "category": "personality", "percentage": value, "sampling_error": None}
            for name, value in facets
        ]
        mean = sum(v for _, v in facets) / len(facets) if facets else None
        nodes.append({"id": trait, "name": trait, "category": "personality", "percentage": mean, "children": children})
    group = {"id": "traits", "name": "Big 5", "children": nodes}
    return {"id": "r", "tree": {"id": "r", "name": "root", "children": [{"id": "personality", "children": [group]}]}}


WORD = re.compile(r"\w+", re.UNICODE)


def _squash(x: float, scale: float) -> float:
    return 1.0 / (1.0 + math.exp(-x / scale)) if scale else 0.5


class WritingStyleModel:
    """A small stand-in model: facet values from writing-style rates.

    Each facet is a squashed rate of one style feature (replies, links,
    mentions, tags, questions, exclamations, word length, vocabulary variety,
    post length, line breaks).  It needs no training data and exists so the
    scoring path can run end to end; its values have no psychological
    meaning.
    """

    def score(self, items: list[dict]) -> dict:
        texts = [(it.get("content") or "") for it in items]
        if not texts:
            raise ValueError("no content")
        n = len(texts)
        words = [w for t in texts for w in WORD.findall(t.lower())]
        nw = max(1, len(words))

        def share(pred) -> float:
            return sum(1 for t in texts if pred(t)) / n

        feats = {
            "replies": sum(1 for it in items if it.get("reply")) / n,
            "links": share(lambda t: "http" in t),
            "mentions": share(lambda t: "@" in t),
            "tags": share(lambda t: "#" in t),
            "questions": share(lambda t: "?" in t),
            "exclaims": share(lambda t: "!" in t),
            "breaks": share(lambda t: "\n" in t),
            "word_len": sum(len(w) for w in words) / nw,
            "variety": len(set(words)) / nw,
            "post_len": nw / n,
        }
        plan = {
            "Openness": [("Variety", feats["variety"] - 0.5, 0.2), ("Vocabulary", feats["word_len"] - 6, 2), ("Links", feats["links"] - 0.3, 0.2),
                          ("Tags", feats["tags"] - 0.2, 0.2), ("Questions", feats["questions"] - 0.1, 0.1), ("Length", feats["post_len"] - 10, 5)],
            "Conscientiousness": [("Order", 0.5 - feats["breaks"], 0.2), ("Measure", 0.2 - feats["exclaims"], 0.1), ("Brevity", 12 - feats["post_len"], 5),
                                   ("Care", feats["word_len"] - 5, 2), ("Plainness", 0.3 - feats["tags"], 0.2), ("Focus", 0.5 - feats["variety"], 0.2)],
            "Extraversion": [("Talk", feats["mentions"] - 0.3, 0.2), ("Replies", feats["replies"] - 0.3, 0.2), ("Energy", feats["exclaims"] - 0.1, 0.1),
                              ("Reach", feats["links"] - 0.2, 0.2), ("Chatter", feats["post_len"] - 8, 4), ("Cheer", feats["exclaims"] - feats["questions"], 0.1)],
            "Agreeableness": [("Warmth", feats["replies"] - 0.2, 0.2), ("Calm", 0.15 - feats["exclaims"], 0.1), ("Ease", 6 - feats["word_len"], 2),
                               ("Openhand", feats["mentions"] - 0.2, 0.2), ("Patience", feats["post_len"] - 10, 5), ("Quiet", 0.2 - feats["tags"], 0.2)],
            "Neuroticism": [("Alarm", feats["exclaims"] - 0.1, 0.1), ("Doubt", feats["questions"] - 0.1, 0.1), ("Scatter", feats["breaks"] - 0.2, 0.2),
                             ("Repeat", 0.5 - feats["variety"], 0.2), ("Haste", 6 - feats["word_len"], 2), ("Burst", 8 - feats["post_len"], 4)],
        }
        traits = {t: [(name, round(_squash(x, s), 6)) for name, x, s in plan[t]] for t in TRAIT_ORDER}
        return score_tree(traits)


def _runner(factory: Callable[[], object]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for pdf in batches:
            codes, bodies = [], []
            for request in pdf["request"]:
                try:
                    items = json.loads(request)["contentItems"]
                    bodies.append(json.dumps(model.score(items)))
                    codes.append(200)
                except Exception as err:
                    bodies.append(json.dumps({"error": type(err).__name__, "message": str(err)}))
                    codes.append(500)
            now = pd.Timestamp.now(tz="UTC")
            yield pd.DataFrame(
                {
                    "screen_name": pdf["screen_name"].values,
                    "requested_at": [now] * len(pdf),
                    "http_status": pd.array(codes, dtype="int32"),
                    "body": bodies,
                }
            )

    return run


def score_with(bundles: DataFrame, factory: Callable[[], object] = WritingStyleModel) -> DataFrame:
    """Applies ``factory()``'s ``score(items)`` to each user's request on the executors."""
    ship_package(bundles.sparkSession)
    return bundles.select("screen_name", "request").mapInPandas(_runner(factory), REPLIES)
