"""The streaming consumer must agree with the batch view of the feed, across a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from grantlens.sources.tables import read_table
from grantlens.streaming import consumer, feed, publish
from tests.oracle import assert_same_rows, spark_rows


def _split_feed(spark, folder, scratch):
    """Write the feed log as two files: early and late offsets of every partition."""
    messages = read_table(spark, folder, "feed_messages")
    cut = messages.groupBy("partition").agg((F.max("offset") / 2).cast("long").alias("cut"))
    tagged = messages.join(cut, "partition")
    early = tagged.where(F.col("offset") <= F.col("cut")).drop("cut")
    late = tagged.where(F.col("offset") > F.col("cut")).drop("cut")
    early.coalesce(1).write.parquet(f"{scratch}/stage/early")
    late.coalesce(1).write.parquet(f"{scratch}/stage/late")
    return f"{scratch}/stage/early", f"{scratch}/stage/late"


def _run_once(spark, source, locations, table, checkpoint):
    stream = consumer.read_feed_stream(spark, path=source, batch_limit=1)
    routed = consumer.route_stream(stream, locations)
    query = consumer.write_latest_snapshots(routed, table, checkpoint)
    query.awaitTermination()


def test_stream_equals_batch_after_restart(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="grantlens-stream-")
    early, late = _split_feed(spark, folder, scratch)
    source = f"{scratch}/source"
    os.makedirs(source)
    locations = read_table(spark, folder, "locations")
    table, checkpoint = f"{scratch}/latest", f"{scratch}/checkpoint"

    for staged in (early, late):
        for name in sorted(os.listdir(staged)):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged, name), os.path.join(source, f"{os.path.basename(staged)}-{name}"))
        _run_once(spark, source, locations, table, checkpoint)

    streamed = consumer.read_latest_snapshots(spark, table).select("location", "partition", "offset")
    batch = feed.latest_snapshots(
        read_table(spark, folder, "feed_messages"), locations
    ).select("location", "partition", "offset")
    assert_same_rows(spark_rows(streamed), spark_rows(batch), ordered=False)


def test_publish_sends_markers_last(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scratch = tempfile.mkdtemp(prefix="grantlens-publish-")
    locations = read_table(spark, folder, "locations")
    latest = feed.latest_snapshots(read_table(spark, folder, "feed_messages"), locations)
    sent = publish.publish(publish.snapshot_messages(latest, locations), publish.file_sender(scratch))
    rows = sent.collect()
    assert rows[-1].value == feed.END_MARKER and rows[-1].key is None
    written = publish.read_sent_files(spark, scratch)
    assert written.count() == latest.count() + locations.select("partition").distinct().count()
    # each message value parses back to the snapshot it came from
    back = written.where(F.col("key").isNotNull()).select(
        F.col("key").alias("location"), F.from_json("value", feed.SNAPSHOT).alias("s")
    )
    original = latest.select("location", F.struct("current_weather", "hourly").alias("o"))
    joined = back.join(original, "location")
    assert joined.where(
        (F.to_json(F.col("s.current_weather")) != F.to_json(F.col("o.current_weather")))
        | (F.to_json(F.col("s.hourly")) != F.to_json(F.col("o.hourly")))
    ).count() == 0
    assert joined.count() == latest.count()


def test_published_topic_streams_back_to_the_same_snapshots(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scratch = tempfile.mkdtemp(prefix="grantlens-loop-")
    locations = read_table(spark, folder, "locations")
    latest = feed.latest_snapshots(read_table(spark, folder, "feed_messages"), locations)
    topic = f"{scratch}/topic"
    publish.publish(publish.snapshot_messages(latest, locations), publish.file_sender(topic))
    publish.publish(publish.snapshot_messages(latest, locations), publish.file_sender(topic))
    log = spark.read.parquet(topic)
    assert log.groupBy("partition", "offset").count().where("count > 1").count() == 0

    stream = consumer.read_feed_stream(spark, path=topic)
    query = consumer.write_latest_snapshots(
        consumer.route_stream(stream, locations), f"{scratch}/latest", f"{scratch}/checkpoint"
    )
    query.awaitTermination()
    streamed = consumer.read_latest_snapshots(spark, f"{scratch}/latest")

    def shape(df):
        return df.select(
            "location", F.to_json("current_weather").alias("c"), F.to_json("hourly").alias("h")
        )

    assert_same_rows(spark_rows(shape(streamed)), spark_rows(shape(latest)), ordered=False)
    # the second publication of each location is the one kept
    last_sent = log.where(F.col("key").isNotNull()).groupBy(F.col("key").alias("location")).agg(
        F.max("offset").alias("offset")
    )
    assert_same_rows(spark_rows(streamed.select("location", "offset")), spark_rows(last_sent),
                     ordered=False)


def test_kafka_feed_may_start_late_and_have_gaps(spark, tmp_path):
    """Made-up messages in Kafka's columns, from offset 7 on, without offset 11."""
    end = feed.END_MARKER
    sent = [(7, None, "cut"), (8, "k", "keyed"), (9, None, end), (10, None, "first"), (12, None, "second"), (13, None, end)]
    rows = [(o, 0, k and k.encode(), v.encode()) for o, k, v in sent]
    log = spark.createDataFrame(rows, "offset long, partition int, key binary, value binary")
    log.withColumn("timestamp", F.current_timestamp()).coalesce(1).write.parquet(f"{tmp_path}/log")
    raw = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/log").schema).parquet(f"{tmp_path}/log")
    places = spark.createDataFrame([(0, 0, "A"), (0, 1, "B")], "partition int, position int, location string")
    query = (
        consumer.route_stream(consumer.from_kafka(raw), places)
        .writeStream.format("parquet").option("path", f"{tmp_path}/out")
        .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    routed = {r.offset: r.location for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert routed == {7: None, 8: "k", 10: "A", 12: "B"}


def test_run_state_carries_across_micro_batches(spark, data_dir):
    import time

    folder = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="grantlens-batches-")
    messages = read_table(spark, folder, "feed_messages")
    top = messages.groupBy("partition").agg(F.max("offset").alias("top"))
    quarter = messages.join(top, "partition").withColumn(
        "q", F.least(F.floor(F.col("offset") * 4 / (F.col("top") + 1)), F.lit(3))
    )
    source = f"{scratch}/source"
    for q in range(4):
        quarter.where(F.col("q") == q).drop("top", "q").coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.2)
    locations = read_table(spark, folder, "locations")
    stream = consumer.read_feed_stream(spark, path=source, batch_limit=1)
    query = consumer.write_latest_snapshots(
        consumer.route_stream(stream, locations), f"{scratch}/latest", f"{scratch}/checkpoint"
    )
    query.awaitTermination()
    assert len(query.recentProgress) >= 4
    streamed = consumer.read_latest_snapshots(spark, f"{scratch}/latest").select("location", "partition", "offset")
    batch = feed.latest_snapshots(messages, locations).select("location", "partition", "offset")
    assert_same_rows(spark_rows(streamed), spark_rows(batch), ordered=False)
