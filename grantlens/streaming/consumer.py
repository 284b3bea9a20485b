"""Structured Streaming consumer of the forecast feed.

``read_feed_stream`` subscribes to the topic (Kafka) or watches a folder of message files.
``route_stream`` gives every message its location: the key when there is one, otherwise the
location whose position equals the message's index in its run. The index is kept per feed
partition in streaming state (``applyInPandasWithState``): the next offset to route and the index
its message will get. Kafka delivers a partition in offset order, and an offset it leaves out does
not exist. Files of a folder may arrive in any order, so messages above a missing offset wait in the
state until it arrives. Offsets routed before are skipped, so repeated delivery and a restart from
the checkpoint give the same routing.

``write_hourly_stream`` appends every snapshot's hourly rows to the table partitioned by forecast
date, with the same flattening as the batch job; the file sink's commit log makes each micro-batch
land exactly once.

``write_latest_snapshots`` keeps one snapshot per location in a table partitioned by location:
each micro-batch picks its latest snapshot per location, merges it with the stored one (the larger
offset wins) and overwrites only the partitions it touched. A replayed batch therefore writes the
same result again.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from grantlens.operators.joins import bounded_broadcast
from grantlens.sources.tables import FEED_MESSAGES
from grantlens.sources.workspace import shared_root
from grantlens.streaming.feed import END_MARKER, is_snapshot, parse_snapshot

_MARKER_BYTES = END_MARKER.encode()
# Metadata of the offset column of a source that delivers each partition in offset order.
_IN_ORDER = "in_order"
# Index of messages in a run whose beginning the stream doesn't hold.
_UNKNOWN = -1

ROUTED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("index", T.IntegerType()),
    ]
)

# The waiting messages are parallel arrays.
_RUN_STATE = T.StructType(
    [
        T.StructField("next_offset", T.LongType()),
        T.StructField("next_index", T.IntegerType()),
        T.StructField("offsets", T.ArrayType(T.LongType())),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.BinaryType())),
    ]
)

LATEST = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)


def from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka's columns as those of the feed; ``offset`` is marked as arriving in order."""
    return raw.select(
        F.col("offset").alias("offset", metadata={_IN_ORDER: True}),
        "partition",
        F.col("key").cast("string").alias("key"),
        "value",
        F.col("timestamp").alias("published_at"),
    )


def read_feed_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """The feed as a stream of (offset, partition, key, value, published_at).

    ``batch_limit`` caps each micro-batch (offsets for Kafka, files for a folder), which also caps
    what one feed partition hands to the router in one batch. ``path`` may also be a single file.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka)
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return from_kafka(reader.load())
    reader = spark.readStream.schema(FEED_MESSAGES)
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    # A file stream takes a single file only as a pattern; this one matches the path itself.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _assign_run_index(key, batches, state, in_order=False):
    """Number one feed partition's messages within their runs, carrying the open run over.

    Unless messages come ``in_order``, only those without a gap before them are numbered; the
    others wait in the state. If they come ``in_order`` and start above offset 0, the first run may
    have lost its beginning: its messages get the index ``_UNKNOWN``.
    """
    next_offset, next_index, *waiting = state.get if state.exists else (0, 0, [], [], [])
    held = pd.DataFrame(dict(zip(("offset", "key", "value"), map(list, waiting)))).assign(partition=key[0])
    pdf = pd.concat([held, *batches] if len(held) else list(batches), ignore_index=True)
    pdf = pdf[pdf["offset"] >= next_offset].drop_duplicates("offset").sort_values("offset")
    offsets = pdf["offset"].to_numpy()
    ready = len(pdf) if in_order else int((offsets == next_offset + np.arange(len(pdf))).sum())
    if in_order and not state.exists and len(pdf) and offsets[0] > 0:
        next_index = _UNKNOWN
    late, pdf = pdf.iloc[ready:], pdf.iloc[:ready]
    keys = [None if pd.isna(k) else k for k in late["key"]]
    waiting = [int(o) for o in late["offset"]], keys, [bytes(v) for v in late["value"]]
    if pdf.empty:
        state.update((next_offset, next_index, *waiting))
        return
    marker = pdf["value"].map(lambda v: bytes(v) == _MARKER_BYTES).to_numpy()
    run = marker.cumsum() - marker
    position = pdf.groupby(run).cumcount().to_numpy()
    index = np.where((run == 0) & (next_index == _UNKNOWN), _UNKNOWN, position + (run == 0) * next_index)
    next_index = 0 if marker[-1] else _UNKNOWN if index[-1] == _UNKNOWN else int(index[-1]) + 1
    state.update((int(pdf["offset"].iloc[-1]) + 1, next_index, *waiting))
    yield pdf.assign(index=index.astype("int32"))[~marker][[f.name for f in ROUTED.fields]]


def route_stream(messages: DataFrame, locations: DataFrame, in_order: bool | None = None) -> DataFrame:
    """Attach ``location`` to every non-marker message of a feed stream.

    ``in_order`` says that each partition arrives in offset order; by default it does if
    ``read_feed_stream`` read it from Kafka. Such a stream may start at any offset and have gaps;
    messages without a key before its first end marker then have no location, since their place in
    the run is unknown. Otherwise a partition's offsets must start at 0 and have no lasting gap.
    """
    if in_order is None:
        in_order = messages.schema["offset"].metadata.get(_IN_ORDER, False)
    indexed = (
        messages.select("partition", "offset", "key", "value")
        .groupBy("partition")
        .applyInPandasWithState(
            partial(_assign_run_index, in_order=in_order), ROUTED, _RUN_STATE, "append", GroupStateTimeout.NoTimeout
        )
    )
    places = bounded_broadcast(
        locations.select(
            "partition", F.col("position").alias("index"), F.col("location").alias("placed")
        )
    )
    return indexed.join(places, ["partition", "index"], "left").select(
        "partition",
        "offset",
        F.coalesce("key", "placed").alias("location"),
        "value",
    )


def latest_in_batch(routed: DataFrame) -> DataFrame:
    """The snapshot with the largest offset per location within one batch of routed messages."""
    snapshots = routed.where(F.col("location").isNotNull() & is_snapshot(F.col("value")))
    best = F.max_by(
        F.struct(
            "offset",
            F.col("partition").alias("feed_partition"),
            F.col("value").cast("string").alias("value"),
        ),
        F.struct("offset", "partition"),
    )
    return snapshots.groupBy("location").agg(best.alias("s")).select("s.*", "location")


def upsert_latest(batch: DataFrame, table: str) -> None:
    """Merge one batch's latest snapshots into the table; larger offsets win."""
    spark = batch.sparkSession
    incoming = latest_in_batch(batch)
    try:
        stored = spark.read.schema(LATEST).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        merged = incoming
    else:
        stored = stored.join(incoming.select("location"), "location", "left_semi")
        merged = stored.select(*LATEST.fieldNames()).unionByName(incoming)
    best = merged.groupBy("location").agg(
        F.max_by(F.struct("offset", "feed_partition", "value"), F.struct("offset", "feed_partition"))
        .alias("s")
    )
    shared_root(spark)
    result = best.select("s.*", "location").checkpoint(eager=True)
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("location")
        .parquet(table)
    )


def write_latest_snapshots(routed: DataFrame, table: str, checkpoint: str, available_now=True):
    """Start the query that keeps the latest snapshot per location in ``table``."""
    writer = (
        routed.writeStream.foreachBatch(lambda batch, _: upsert_latest(batch, table))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The stored latest snapshots in the shape the weather analytics read."""
    stored = spark.read.schema(LATEST).parquet(table)
    parsed = stored.select(
        "location",
        F.col("feed_partition").alias("partition"),
        "offset",
        parse_snapshot(F.col("value")).alias("s"),
        "value",
    )
    return parsed.select(
        "location", "partition", "offset", "s.current_weather", "s.hourly", "s.latitude",
        "s.longitude", "s.timezone", "value",
    )


def keep_messages(messages: DataFrame, path: str, checkpoint: str, available_now=True):
    """Start the query that appends every message of a feed stream to the log at ``path``."""
    writer = (
        messages.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def snapshot_stream(routed: DataFrame) -> DataFrame:
    """Routed messages that are snapshots of a known location, parsed."""
    snapshots = routed.where(F.col("location").isNotNull() & is_snapshot(F.col("value")))
    parsed = snapshots.select(
        "location", "partition", "offset", parse_snapshot(F.col("value")).alias("s")
    )
    return parsed.select("location", "partition", "offset", "s.current_weather", "s.hourly")


def write_hourly_stream(routed: DataFrame, path: str, checkpoint: str, available_now=True):
    """Start the query that appends flattened hourly rows to ``path``, partitioned by date."""
    from grantlens.plans.weather import flatten_forecasts

    hourly = flatten_forecasts(snapshot_stream(routed)).withColumn("date", F.to_date("time"))
    writer = (
        hourly.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
