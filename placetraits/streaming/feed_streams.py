"""The feed as a stream: tagging, quarantine, numbering, first sightings, counts.

The feed source is a folder of Parquet files of (seq, received_at, value),
read with an explicit schema and replayed in file order; files are expected to
arrive in ascending ``seq``.  A row the recorder wrote twice is
dropped however late it comes, and no first delivery is: the numbers seen stay
in the query's state, which RocksDB keeps on disk.

Exactly-once output comes from two patterns:

* sinks with a commit log (the Parquet file sink), and
* ``foreachBatch`` writers that put each micro-batch into its own
  ``batch_id`` partition with dynamic partition overwrite, so a retried
  micro-batch replaces its own rows instead of adding to them.

Every query has its own checkpoint folder; restarting with the same folder
resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..config import QUOTA
from ..functions.columns import utc_day, utc_hour
from ..functions.ranking import number_rows
from ..operators.messages import MALFORMED, MISSING_USER, USABLE, parse_messages, quarantine_bad_messages, seq_bucket_width
from ..operators.regions import flag_in_any_box, tag_points
from ..schemas import FEED_TABLE
from ..session import ship_package
from ..sources.sinks import path_exists, upsert_partitions

#: Messages in a range that is numbered as one, about.
NUMBERED_ROWS = 1 << 16
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ARRIVALS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("idx", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("protected", T.BooleanType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

FIRST_SEEN = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("idx", T.LongType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("region", T.StringType()),
    ]
)

CAPPED = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("rank", T.LongType()),
    ]
)


def read_feed_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream, with the feed's explicit schema."""
    reader = spark.readStream.schema(FEED_TABLE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select("seq", "received_at", "value")


def distinct_stream(feed: DataFrame) -> DataFrame:
    """Drops copies of a message (same seq)."""
    return feed.dropDuplicates(["seq"])


def distinct_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """``seq`` and the parsed ``columns`` of each message once; ``value`` is kept for bad messages only.

    Copies are dropped after the parse, so that no raw text of a usable message is shuffled.
    """
    raw = F.when(F.col("outcome") != USABLE, F.col("value"))
    return parse_messages(feed).withColumn("value", raw).select("seq", *columns).dropDuplicates(["seq"])


def _run(writer, checkpoint: str, available_now: bool = True, state_partitions: int | None = None):
    """Starts a query; ``state_partitions`` fixes its shuffle and state partitions.

    A query takes its partition count from the session when it first starts
    and keeps it in its checkpoint; the session setting is restored at once.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    spark = SparkSession.getActiveSession()
    wanted = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        q = w.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if available_now:
        q.awaitTermination()
    return q


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


# ---------------------------------------------------------------- stateless

def stream_tag_regions(feed: DataFrame, boxes: DataFrame, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None):
    """Public usable messages labelled by box into ``out/tagged``; bad ones into ``out/quarantine``."""
    parsed = distinct_messages(feed, "received_at", "outcome", "screen_name", "protected", "lon", "lat", "value")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        public = batch.filter((F.col("outcome") == USABLE) & (F.col("protected") == F.lit(False)))
        tagged = tag_points(public.select("seq", "screen_name", "lon", "lat"), boxes)
        upsert_partitions(_with_batch(tagged, batch_id), f"{out}/tagged", ["batch_id"])
        upsert_partitions(_with_batch(quarantine_bad_messages(batch), batch_id), f"{out}/quarantine", ["batch_id"])
        batch.unpersist()

    return _run(parsed.writeStream.foreachBatch(each), checkpoint, available_now, state_partitions)


def stream_quarantine(feed: DataFrame, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None):
    """Unusable messages appended to a Parquet sink, each exactly once."""
    bad = quarantine_bad_messages(parse_messages(feed)).dropDuplicates(["seq"])
    return _run(bad.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now, state_partitions)


# ---------------------------------------------------------------- numbering

def _progress_total(spark: SparkSession, folder: str, batch_id: int) -> tuple[bool, int]:
    """(already done, usable messages before this batch) from the progress table.

    Every micro-batch writes its row, so the previous batch's partition holds
    the running total; the whole table is read only if that row is missing.
    """
    if not path_exists(spark, folder):
        return False, 0
    if path_exists(spark, f"{folder}/batch_id={batch_id}"):
        return True, 0
    prev = f"{folder}/batch_id={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, prev):
        return False, int(spark.read.parquet(prev).first()["total"])
    rows = spark.read.parquet(folder).agg(
        F.max(F.when(F.col("batch_id") < batch_id, F.col("total"))).alias("before")
    ).first()
    return False, int(rows["before"] or 0)


def ingest_feed(
    feed: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
    then: Callable[[DataFrame, int], None] | None = None,
):
    """Parses, numbers and stores the feed micro-batch by micro-batch.

    Writes ``out/arrivals`` (usable messages with their arrival number ``idx``),
    ``out/quarantine`` (bad messages) and ``out/progress`` (usable messages so
    far, one row per micro-batch).  Numbers continue from the previous
    micro-batch, so with batches in ascending seq they equal a numbering of
    the whole feed.  A micro-batch already in the progress table is skipped.
    ``then`` gets each micro-batch's arrivals and its number before the
    micro-batch counts as done; if that fails, both are repeated.
    """
    stored = [f.name for f in ARRIVALS.fields if f.name not in ("seq", "idx", "batch_id")]
    parsed = distinct_messages(feed, *stored, "outcome", "value")
    spark = feed.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        done, before = _progress_total(spark, f"{out}/progress", batch_id)
        if done:
            return
        batch.persist()
        usable = batch.filter(F.col("outcome") == USABLE)
        width = seq_bucket_width(usable, NUMBERED_ROWS)
        numbered = number_rows(usable, "seq", "_local", bucket_width=width).withColumn("idx", F.col("_local") + F.lit(before))
        arrivals = numbered.select(*[f.name for f in ARRIVALS.fields if f.name != "batch_id"])
        upsert_partitions(_with_batch(arrivals, batch_id), f"{out}/arrivals", ["batch_id"])
        upsert_partitions(_with_batch(quarantine_bad_messages(batch), batch_id), f"{out}/quarantine", ["batch_id"])
        if then:
            then(spark.read.schema(ARRIVALS).parquet(f"{out}/arrivals").filter(F.col("batch_id") == batch_id), batch_id)
        n = usable.count()
        progress = spark.createDataFrame([(batch_id, before + n)], "batch_id long, total long")
        upsert_partitions(progress, f"{out}/progress", ["batch_id"])
        batch.unpersist()

    return _run(parsed.writeStream.foreachBatch(each), checkpoint, available_now, state_partitions)


def read_arrivals_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(ARRIVALS).parquet(folder)


# ---------------------------------------------------------------- stateful

def _first_seen_state(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emits a user once: their lowest (seq, priority) sighting, over all chunks."""
    if state.exists:
        for _ in chunks:
            pass
        return
    best = None
    for pdf in chunks:
        if pdf.empty:
            continue
        top = pdf.sort_values(["seq", "priority"]).iloc[0]
        if best is None or (top["seq"], top["priority"]) < (best["seq"], best["priority"]):
            best = top
    if best is None:
        return
    state.update((True,))
    yield pd.DataFrame(
        {
            "screen_name": [key[0]],
            "first_seq": [int(best["seq"])],
            "idx": [int(best["idx"])],
            "priority": [int(best["priority"])],
            "region": [best["region"]],
        }
    )


def first_seen_stream(arrivals: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each public author once, with their first tagged sighting, from an arrivals stream."""
    ship_package(arrivals.sparkSession)
    public = arrivals.filter(F.col("protected") == F.lit(False)).select("seq", "idx", "screen_name", "lon", "lat")
    sights = tag_points(public, boxes).select("screen_name", "seq", "idx", "priority", "region")
    return sights.groupBy("screen_name").applyInPandasWithState(
        _first_seen_state, FIRST_SEEN, "seen boolean", "append", GroupStateTimeout.NoTimeout
    )


def _cap_state(quota: int):
    def admit(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get[0] if state.exists else 0
        frames = [p for p in chunks if not p.empty]
        if held >= quota or not frames:
            return
        new = pd.concat(frames).sort_values("first_seq").head(quota - held)
        state.update((held + len(new),))
        yield pd.DataFrame(
            {
                "region": new["region"].values,
                "screen_name": new["screen_name"].values,
                "first_seq": new["first_seq"].astype("int64").values,
                "rank": range(held + 1, held + len(new) + 1),
            }
        )

    return admit


def cap_stream(first_seen: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Admits first sightings into each region until it holds ``quota`` users.

    The state is one count per region.  With first sightings arriving in
    ascending ``first_seq`` (a feed replayed in order), the admitted users are
    each region's ``quota`` earliest.
    """
    ship_package(first_seen.sparkSession)
    return first_seen.select("region", "screen_name", "first_seq").groupBy("region").applyInPandasWithState(
        _cap_state(quota), CAPPED, "held long", "append", GroupStateTimeout.NoTimeout
    )


def stream_first_seen(arrivals: DataFrame, boxes: DataFrame, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None):
    return _run(first_seen_stream(arrivals, boxes).writeStream.format("parquet").option("path", out), checkpoint, available_now, state_partitions)


def stream_cap_per_region(first_seen: DataFrame, out: str, checkpoint: str, quota: int = QUOTA, available_now: bool = True, state_partitions: int | None = None):
    return _run(cap_stream(first_seen, quota).writeStream.format("parquet").option("path", out), checkpoint, available_now, state_partitions)


# ---------------------------------------------------------------- running counts

def _overwrite_each(out: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return each


def stream_region_hourly_volume(arrivals: DataFrame, boxes: DataFrame, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None):
    """Running distinct posts and authors per (region, creation hour).

    Posts and (region, hour, author) pairs are each deduplicated in state, so
    a redelivery counts once and a late post lands in its own hour however
    late it is; the per-cell counts are a complete-mode aggregate, written as
    a whole table after every micro-batch.
    """
    public = arrivals.filter(F.col("protected") == F.lit(False)).select("post_id", "screen_name", "created_at", "lon", "lat")
    sights = tag_points(public, boxes).withColumn("hour", utc_hour(F.col("created_at")))

    def distinct(column: str) -> DataFrame:
        keys = ["region", "hour", column]
        return sights.select(*keys).dropDuplicates(keys)

    posts = distinct("post_id").filter("post_id is not null").select("region", "hour", F.lit(1).alias("p"), F.lit(0).alias("u"))
    users = distinct("screen_name").select("region", "hour", F.lit(0).alias("p"), F.lit(1).alias("u"))
    counts = posts.unionByName(users).groupBy("region", "hour").agg(
        F.sum("p").cast("long").alias("n_posts"), F.sum("u").cast("long").alias("n_users")
    )
    return _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each(out)), checkpoint, available_now, state_partitions)


def stream_feed_quality(feed: DataFrame, boxes: DataFrame, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None):
    """Running daily counts of message outcomes, each distinct message once."""
    parsed = flag_in_any_box(distinct_messages(feed, "received_at", "outcome", "protected", "lon", "lat"), boxes)
    usable = F.col("outcome") == USABLE
    has_point = usable & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    in_box = F.col("in_box")

    def n(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    counts = parsed.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        n(F.col("outcome") == MALFORMED).alias("malformed_json"),
        n(F.col("outcome") == MISSING_USER).alias("missing_user"),
        n(usable).alias("usable"),
        n(usable & ~F.coalesce(F.col("protected") == F.lit(False), F.lit(False))).alias("not_public"),
        n(usable & (F.col("lon").isNull() | F.col("lat").isNull())).alias("no_point"),
        n(has_point & ~in_box).alias("outside"),
        n(has_point & in_box).alias("tagged"),
    )
    return _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each(out)), checkpoint, available_now, state_partitions)
