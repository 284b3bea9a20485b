"""Publishing forecast snapshots to the feed topic.

Each location's snapshot becomes one keyed JSON message in the location's partition; after all
snapshots of a partition come its end marker. Snapshots and markers are sent as two separate,
sequential writes, so a marker can never overtake a snapshot of its partition whatever the number
of writing tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.operators.joins import bounded_broadcast
from grantlens.sources.tables import FEED_MESSAGES
from grantlens.streaming.feed import END_MARKER, SNAPSHOT

def snapshot_messages(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """partition, key and JSON value of each location's snapshot (current reading and hours).

    The two members are taken from the snapshot's own text, with their nulls and unknown fields.
    """
    member = lambda name: F.coalesce(F.get_json_object("value", f"$.{name}"), F.lit("null"))
    home = bounded_broadcast(
        locations.select("location", F.col("partition").alias("home_partition"))
    )
    return latest.join(home, "location", "left").select(
        F.coalesce("home_partition", "partition").cast("int").alias("partition"),
        F.col("location").alias("key"),
        F.concat(
            F.lit('{"current_weather":'), member("current_weather"),
            F.lit(',"hourly":'), member("hourly"), F.lit("}"),
        ).alias("value"),
    )


def end_markers(messages: DataFrame) -> DataFrame:
    """One end marker per partition that carries messages."""
    return messages.select("partition").distinct().select(
        "partition", F.lit(None).cast("string").alias("key"), F.lit(END_MARKER).alias("value")
    )


def publish(messages: DataFrame, send: Callable[[DataFrame], None]) -> DataFrame:
    """Send the messages, then one end marker per partition; return everything sent, in order."""
    markers = end_markers(messages)
    send(messages)
    send(markers)
    return messages.withColumn("_last", F.lit(False)).unionByName(
        markers.withColumn("_last", F.lit(True))
    ).orderBy("partition", "_last", "key").drop("_last")


def kafka_sender(servers: str, topic: str, **options) -> Callable[[DataFrame], None]:
    """A sender writing (partition, key, value) rows to a Kafka topic (needs the Kafka connector)."""

    def send(df: DataFrame) -> None:
        (
            df.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .options(**options)
            .save()
        )

    return send


def file_sender(path: str) -> Callable[[DataFrame], None]:
    """A sender appending messages to a topic kept as Parquet files under ``path``.

    Rows get the feed's log layout (offset, partition, key, value, published_at): offsets continue
    from the partition's current end, in the order the rows are sent, so the folder can be read
    back, in batch or as a stream, like the topic itself. One send must not run concurrently with
    another on the same folder.
    """

    def send(df: DataFrame) -> None:
        spark = df.sparkSession
        try:
            ends = spark.read.schema(FEED_MESSAGES).parquet(path).groupBy("partition").agg(
                (F.max("offset") + 1).alias("base")
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            ends = spark.createDataFrame([], "partition int, base long")
        numbered = df.withColumn("_seq", F.monotonically_increasing_id())
        order = Window.partitionBy("partition").orderBy("_seq")
        rows = numbered.join(F.broadcast(ends), "partition", "left").select(
            (F.coalesce("base", F.lit(0).cast("long")) + F.row_number().over(order) - 1).alias(
                "offset"
            ),
            F.col("partition").cast("int").alias("partition"),
            F.col("key"),
            F.col("value").cast("binary").alias("value"),
            F.current_timestamp().alias("published_at"),
        )
        rows.write.mode("append").parquet(path)

    return send


def read_sent_files(spark, path: str) -> DataFrame:
    """The messages of a file topic written by ``file_sender``, as (partition, key, value text),
    in partition and offset order."""
    log = spark.read.schema(FEED_MESSAGES).parquet(path).orderBy("partition", "offset")
    return log.select("partition", "key", F.col("value").cast("string").alias("value"))


def fetch_snapshots(
    locations: DataFrame,
    client_factory: Callable[[], Callable[[float, float], str]],
    tasks: int | None = None,
) -> DataFrame:
    """Request one forecast per location; each task opens one client and reuses it.

    Locations are spread over ``tasks`` tasks, by default one for every core.

    ``client_factory()`` returns ``fetch(latitude, longitude) -> JSON text``. Replies that are not a
    snapshot (error bodies, failures) are kept with ``ok = false`` so the caller can see them.
    Returns location, partition, value (the JSON text) and ok.
    """

    def run(batches):
        import json

        fetch = client_factory()
        for batch in batches:
            values, oks = [], []
            for lat, lon in zip(batch["latitude"], batch["longitude"]):
                try:
                    values.append(fetch(float(lat), float(lon)))
                    oks.append(True)
                except Exception as error:
                    values.append(json.dumps({"error": True, "reason": str(error)}))
                    oks.append(False)
            yield pd.DataFrame(
                {
                    "location": batch["location"],
                    "partition": batch["partition"],
                    "value": values,
                    "ok": oks,
                }
            )

    tasks = tasks or locations.sparkSession.sparkContext.defaultParallelism
    spread = locations.select("location", "latitude", "longitude", "partition").repartition(tasks)
    replies = spread.mapInPandas(
        run, "location string, partition int, value string, ok boolean"
    )
    parsed = F.from_json("value", SNAPSHOT)
    return replies.withColumn(
        "ok", F.col("ok") & parsed["current_weather"]["time"].isNotNull()
    )
