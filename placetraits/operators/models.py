"""Learning from profiles: clusters of users, and telling regions apart.

Both work on user vectors: a user's five selected facet values in trait
order.  The heavy lifting is Spark ML; the centroids and the region classes are
a handful of numbers, compared with each user as literal expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import TRAIT_ORDER
from .profiles import nearest_of

VECTOR = [t.lower() for t in TRAIT_ORDER]


USERS_PER_PARTITION = 200_000


def _sized(points: DataFrame) -> DataFrame:
    """The points cached in about one partition per ``USERS_PER_PARTITION`` users.

    Iterative learners run one pass per iteration; after a shuffle the points
    would otherwise sit in as many partitions as the session's shuffle setting,
    most of them nearly empty.
    """
    n = points.count()
    parts = max(1, -(-n // USERS_PER_PARTITION))
    return points.repartition(parts).cache()


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    return points.withColumn("_b", nearest_of(VECTOR, list(enumerate(centers)))).withColumn(
        "cluster", F.col("_b.k").cast("int")
    ).withColumn("distance", F.col("_b.d")).drop("_b")


def cluster_profiles(points: DataFrame, k: int = 4, seed: int = 7, tol: float = 1e-12) -> DataFrame:
    """k-means clusters of user vectors: (region, screen_name, cluster, distance).

    Spark ML gives the starting centroids; Lloyd steps then run until the
    centroids stop moving, so that every centroid is the mean of its members
    and every user is at its nearest centroid.  A cluster left empty is
    re-seeded with the user farthest from their centroid, so with at least
    ``k`` distinct users all ``k`` clusters are used.
    """
    points = _sized(points.select("region", "screen_name", *VECTOR))
    n_distinct = points.select(*VECTOR).distinct().limit(k).count()
    if n_distinct == 0:
        return points.select("region", "screen_name", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    k_eff = min(k, n_distinct)
    feats = VectorAssembler(inputCols=VECTOR, outputCol="features").transform(points)
    model = KMeans(k=k_eff, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(feats)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k_eff:
        centers.append(centers[-1])
    while True:
        assigned = _assign(points, centers)
        stats = {
            r["cluster"]: [r[c] for c in VECTOR]
            for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in VECTOR]).collect()
        }
        empty = [i for i in range(k_eff) if i not in stats]
        if empty:
            far = assigned.orderBy(F.col("distance").desc(), "region", "screen_name").first()
            stats[empty[0]] = [far[c] for c in VECTOR]
            for i in empty[1:]:
                stats[i] = centers[i]
        new = [stats[i] for i in range(k_eff)]
        moved = max(abs(a - b) for ca, cb in zip(new, centers) for a, b in zip(ca, cb))
        centers = new
        if not empty and moved <= tol:
            return _assign(points, centers).select("region", "screen_name", "cluster", "distance")


def _in_test(name: F.Column, test_share: float) -> F.Column:
    """Deterministic held-out split: the low ``test_share`` of a name's hash range."""
    h = F.xxhash64(name).cast("double")
    return (h - F.lit(float(-(2**63)))) / F.lit(float(2**64)) < F.lit(test_share)


def predict_regions(points: DataFrame, test_share: float = 0.3, reg_param: float = 0.01) -> DataFrame:
    """Multinomial logistic regression from the five values to the region.

    Trains on the users outside a held-out share and predicts every user:
    (region, screen_name, split, predicted, probability, correct).  Accuracy
    on the held-out users above the majority rate says the regions differ.
    """
    data = _sized(points).withColumn("split", F.when(_in_test(F.col("screen_name"), test_share), "test").otherwise("train"))
    train = data.filter(F.col("split") == "train")
    indexer = StringIndexer(inputCol="region", outputCol="label", handleInvalid="keep").fit(train)
    labels = indexer.labels
    feats = VectorAssembler(inputCols=VECTOR, outputCol="features")
    lr = LogisticRegression(family="multinomial", regParam=reg_param, maxIter=100, featuresCol="features", labelCol="label")
    model = lr.fit(feats.transform(indexer.transform(train)))
    scored = model.transform(feats.transform(data))
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select(
        "region",
        "screen_name",
        "split",
        label_of.alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("probability"),
        (label_of == F.col("region")).alias("correct"),
    )


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Held-out accuracy per region beside the share of the majority region."""
    test = predictions.filter(F.col("split") == "test")
    return test.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(F.col("correct").cast("long")).alias("n_correct")
    )


