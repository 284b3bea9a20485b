"""What counts as a snapshot, what is published of it, and streams whose files arrive out of order.

All messages are made up for the tests.
"""

import json
import tempfile

from pyspark.sql import functions as F
from grantlens.streaming import consumer, feed, publish

GOOD = '{"current_weather":{"time":"2026-03-01T00:00","winddirection":null,"gust":7},"hourly":{"time":["2026-03-01T00:00"]}}'


def _messages(spark, values):
    rows = [(k, 0, None, v.encode(), None) for k, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "offset long, partition int, key string, value binary, published_at timestamp"
    )


def test_only_one_whole_document_is_a_snapshot(spark):
    values = [GOOD, GOOD + " x", GOOD.replace('"', "'"), GOOD + "," + GOOD, '"EOF"', '{"error":true}', "", "[" + GOOD + "]"]
    found = _messages(spark, values).orderBy("offset").select(feed.is_snapshot(F.col("value"))).collect()
    assert [r[0] for r in found] == [True] + [False] * 7


def test_published_members_keep_nulls_and_unknown_fields(spark):
    places = spark.createDataFrame([("A", 0, 0)], "location string, partition int, position int")
    latest = feed.latest_snapshots(_messages(spark, [GOOD, '"EOF"']), places)
    value = publish.snapshot_messages(latest, places).first()["value"]
    assert json.loads(value) == json.loads(GOOD)


def test_stream_waits_for_missing_offsets(spark):
    places = spark.createDataFrame(
        [("A", 0, 0), ("B", 0, 1)], "location string, partition int, position int"
    )
    messages = _messages(spark, [GOOD, GOOD, '"EOF"', GOOD, GOOD, '"EOF"'])
    folder = tempfile.mkdtemp()
    for offset in (5, 3, 4, 0, 2, 1, 1):
        messages.where(F.col("offset") == offset).coalesce(1).write.mode("append").parquet(folder)
    stream = consumer.route_stream(consumer.read_feed_stream(spark, folder, batch_limit=1), places)
    query = (
        stream.writeStream.format("memory").queryName("routed_late")
        .option("checkpointLocation", tempfile.mkdtemp()).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    routed = spark.table("routed_late").select("offset", "location").orderBy("offset").collect()
    assert [tuple(r) for r in routed] == [(0, "A"), (1, "B"), (3, "A"), (4, "B")]
