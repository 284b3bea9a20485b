"""Batch view of the forecast feed: which message belongs to which location, and what it says.

A feed run sends one snapshot per location of a partition, in position order, then the end marker
``"EOF"`` (with its quotes). Keyed producers name the location in the key; older producers send
no key, so a message's location is the one whose position equals the message's index in its run
(error bodies count, so a lost message shifts every later one). Rows with equal
``(partition, offset)`` are deliveries of one message.

The run index needs, for every message, how many messages of its partition came since the
previous end marker. A window over a whole feed partition, or over a whole run, would put an
unbounded group in one task (nothing promises that markers come often), so the counts are
assembled in two phases over fixed offset chunks: running counts inside each
``(partition, chunk)``, and running totals over a small per-chunk summary.

The payloads are read once: a slim row per distinct message (partition, offset, key, whether it is
a marker or a snapshot) is checkpointed to the shared checkpoint folder, already partitioned by
``(partition, chunk)``, and every later step reads that. Payloads are joined back only for the
messages a query returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.operators.joins import bounded_broadcast
from grantlens.sources.workspace import shared_root

END_MARKER = '"EOF"'

# Offsets per chunk of the two-phase search for the previous end marker.
OFFSET_CHUNK = 1 << 16

HOURLY_FIELDS = (
    "time",
    "temperature_2m",
    "apparent_temperature",
    "relativehumidity_2m",
    "precipitation",
    "precipitation_probability",
    "visibility",
    "windspeed_10m",
    "pressure_msl",
)

CURRENT_WEATHER = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("weathercode", T.IntegerType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("winddirection", T.DoubleType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField(name, T.ArrayType(T.StringType() if name == "time" else T.DoubleType()))
        for name in HOURLY_FIELDS
    ]
)

SNAPSHOT = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("current_weather", CURRENT_WEATHER),
        T.StructField("hourly", HOURLY),
    ]
)

# Local times in snapshots: yyyy-MM-ddTHH:mm, no zone.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
LOCAL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def value_text(value: Column) -> Column:
    return value.cast("string")


def is_marker(value: Column) -> Column:
    return value_text(value) == END_MARKER


# Just enough of a snapshot to recognise one: a JSON object with a current reading time.
_RECOGNISE = T.StructType(
    [T.StructField("current_weather", T.StructType([T.StructField("time", T.StringType())]))]
)


def _only_document(value: Column, schema: T.StructType) -> Column:
    """The value's one JSON object; null when it holds anything else or more.

    A parser that is given one object ignores text after it, so the value is read as an array of
    its documents.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), value_text(value), F.lit("]")), T.ArrayType(schema), strict)
    return F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))


def is_snapshot(value: Column) -> Column:
    """The value is one JSON object with a non-null ``current_weather.time``.

    Markers, error bodies and unparsable values are not. Only the time is materialised, so the
    hourly arrays of every message are skipped rather than built.
    """
    return F.coalesce(_only_document(value, _RECOGNISE)["current_weather"]["time"].isNotNull(), F.lit(False))


def parse_snapshot(value: Column, schema: T.StructType = SNAPSHOT) -> Column:
    """The snapshot struct of a message value, in full or as far as ``schema`` goes."""
    return _only_document(value, schema)


def local_time(text: Column) -> Column:
    """A ``yyyy-MM-ddTHH:mm`` local time string as a zone-less timestamp; null when malformed.

    The text is cast straight to ``timestamp_ntz`` and never passes through a time zone, so wall
    clock times inside a daylight-saving gap of the session zone are kept as written.
    """
    return F.when(text.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def route_messages(
    messages: DataFrame,
    locations: DataFrame,
    chunk: int = OFFSET_CHUNK,
    facts: dict[str, Column] | None = None,
):
    """One row per distinct (partition, offset) that is not an end marker.

    Columns: partition, offset, location (null when none fits), keyed, copies (how often it was
    delivered), and those of ``facts``, which are computed from the payload as it is read; by default
    ``snapshot``, whether it is a snapshot.
    """
    if facts is None:
        facts = {"snapshot": is_snapshot(F.col("value"))}
    shared_root(messages.sparkSession)
    slim = (
        messages.select(
            "partition",
            "offset",
            "key",
            is_marker(F.col("value")).alias("marker"),
            *(fact.alias(name) for name, fact in facts.items()),
        )
        .withColumn("chunk", F.floor(F.col("offset") / chunk))
        .repartition("partition", "chunk")
        .groupBy("partition", "chunk", "offset")
        .agg(*(F.first(c).alias(c) for c in ("key", "marker", *facts)), F.count(F.lit(1)).alias("copies"))
        .checkpoint(eager=True)
    )
    # A message's index in its run is the number of non-marker messages after the run's end
    # marker and before the message. With through(x) = non-marker messages at offsets <= x in the
    # partition, index = through(message) - through(previous marker) - 1. Both prefix counts are
    # assembled from chunk-local windows and a running total over the (small) chunk summary.
    message = (~F.col("marker")).cast("long")
    in_chunk = Window.partitionBy("partition", "chunk").orderBy("offset")
    slim = slim.withColumn(
        "count_in_chunk", F.sum(message).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "marker_count_before",
        F.max(F.when(F.col("marker"), F.col("count_in_chunk"))).over(
            in_chunk.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    chunks = slim.groupBy("partition", "chunk").agg(
        F.sum(message).alias("messages"),
        F.max(F.when(F.col("marker"), F.col("count_in_chunk"))).alias("last_marker_count"),
    )
    earlier = Window.partitionBy("partition").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunks = chunks.withColumn(
        "messages_before", F.coalesce(F.sum("messages").over(earlier), F.lit(0).cast("long"))
    ).withColumn("chunk_base", F.col("messages_before") + F.col("last_marker_count"))
    carry = chunks.select(
        "partition",
        "chunk",
        "messages_before",
        F.max("chunk_base").over(earlier).alias("carried_base"),
    )
    base = F.coalesce(
        F.col("messages_before") + F.col("marker_count_before"),
        F.col("carried_base"),
        F.lit(0).cast("long"),
    )
    numbered = (
        slim.where(~F.col("marker"))
        .join(carry, ["partition", "chunk"])
        .withColumn(
            "index",
            (F.col("messages_before") + F.col("count_in_chunk") - base - 1).cast("int"),
        )
    )
    places = bounded_broadcast(
        locations.select(
            "partition", F.col("position").alias("index"), F.col("location").alias("placed")
        )
    )
    return numbered.join(places, ["partition", "index"], "left").select(
        "partition",
        "offset",
        F.coalesce(F.col("key"), F.col("placed")).alias("location"),
        F.col("key").isNotNull().alias("keyed"),
        "copies",
        *facts,
    )


def until_end_marker(messages: DataFrame) -> DataFrame:
    """The messages of each partition that come before its first end marker.

    For a log holding a single run; a partition without a marker keeps all its messages.
    """
    first_marker = (
        messages.where(is_marker(F.col("value")))
        .groupBy("partition")
        .agg(F.min("offset").alias("_end"))
    )
    return (
        messages.join(first_marker, "partition", "left")
        .where(F.col("_end").isNull() | (F.col("offset") < F.col("_end")))
        .drop("_end")
    )


def routed_snapshots(messages: DataFrame, locations: DataFrame) -> DataFrame:
    """Every snapshot message with a location: location, partition, offset and the parsed payload.

    Messages with a key go straight from the scan to the result. Only payloads without a key, and
    those delivered more than once, have to meet their routing first, and only the latter shuffle
    unless these are very many.
    """
    routed = route_messages(messages, locations, facts={}).select("partition", "offset", "location", "keyed", "copies")
    routed = routed.checkpoint(eager=True)
    repeated = routed.where("copies > 1").select("partition", "offset", "location", "keyed")
    unkeyed = messages.where("key IS NULL")
    placed = routed.where("copies = 1 AND NOT keyed AND location IS NOT NULL").select("partition", "offset", "location")
    payloads = keyed_payloads(messages, repeated)
    for few, keys in ((unkeyed, placed), (messages, repeated.where("location IS NOT NULL").drop("keyed"))):
        found = few.select("partition", "offset", "value").join(bounded_broadcast(keys), ["partition", "offset"])
        found = found.select("location", "partition", "offset", "value")
        payloads = payloads.unionByName(found if few is unkeyed else found.dropDuplicates(["partition", "offset"]))
    return _parsed(payloads).where("current_weather.time IS NOT NULL")


def keyed_payloads(messages: DataFrame, repeated: DataFrame) -> DataFrame:
    """location, partition, offset and value of keyed messages, without those of ``repeated``."""
    keyed = messages.where(F.col("key").isNotNull() & ~is_marker(F.col("value")))
    single = keyed.join(bounded_broadcast(repeated.select("partition", "offset")), ["partition", "offset"], "left_anti")
    return single.select(F.col("key").alias("location"), "partition", "offset", "value")


def latest_snapshots(messages: DataFrame, locations: DataFrame) -> DataFrame:
    """The latest snapshot of each location: the one with the largest offset (arrival order).

    The choice is made on slim rows (one per location after partial aggregation); only the chosen
    messages' payloads are read back and parsed.
    """
    routed = route_messages(messages, locations).where(
        F.col("snapshot") & F.col("location").isNotNull()
    )
    chosen = routed.groupBy("location").agg(
        F.max(F.struct("offset", "partition")).alias("latest")
    ).select("location", "latest.partition", "latest.offset")
    # One slim row per location: sent to the scan of the payloads, which then needs no shuffle.
    return _with_payload(bounded_broadcast(chosen.checkpoint(eager=True)), messages)


def _with_payload(keys: DataFrame, messages: DataFrame) -> DataFrame:
    payloads = messages.select("partition", "offset", "value")
    return _parsed(keys.join(payloads, ["partition", "offset"]).dropDuplicates(["partition", "offset"]))


def _parsed(payloads: DataFrame) -> DataFrame:
    parsed = payloads.select(
        "location", "partition", "offset", parse_snapshot(F.col("value")).alias("s"),
        value_text(F.col("value")).alias("value"),
    )
    return parsed.select(
        "location", "partition", "offset", "s.current_weather", "s.hourly", "s.latitude",
        "s.longitude", "s.timezone", "value",
    )


def routing_table(messages: DataFrame, locations: DataFrame) -> DataFrame:
    """partition, offset, location and keyed for every distinct non-marker message."""
    return route_messages(messages, locations, facts={}).drop("copies")


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the raw tables: one window over each whole partition.

FEED_CTE = """
m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, decode(value) AS v
      FROM feed_messages),
f AS (SELECT *, v = '"EOF"' AS marker,
             coalesce(sum(CASE WHEN v = '"EOF"' THEN 1 ELSE 0 END) OVER (
               PARTITION BY "partition" ORDER BY "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
      FROM m),
n AS (SELECT *, row_number() OVER (PARTITION BY "partition", run ORDER BY "offset") - 1 AS idx
      FROM f WHERE NOT marker),
routed AS (SELECT n."partition", n."offset", coalesce(n.key, l.location) AS location,
                  n.key IS NOT NULL AS keyed, n.v
           FROM n LEFT JOIN locations l ON l."partition" = n."partition" AND l.position = n.idx),
snap AS (SELECT location, "partition", "offset", v FROM routed
         WHERE location IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
           AND json_extract_string(v, '$.current_weather.time') IS NOT NULL),
latest AS (SELECT location, "partition", "offset", v FROM (
             SELECT *, row_number() OVER (PARTITION BY location ORDER BY "offset" DESC,
                                                       "partition" DESC) AS rn FROM snap)
           WHERE rn = 1)
"""

ROUTE_UNKEYED_MESSAGES_SQL = f"""
WITH {FEED_CTE}
SELECT "partition", "offset", location, keyed FROM routed ORDER BY "partition", "offset"
"""

CONSUME_FORECAST_FEED_SQL = f"""
WITH {FEED_CTE}
SELECT location, "partition", "offset",
       strptime(json_extract_string(v, '$.current_weather.time'), '%Y-%m-%dT%H:%M') AS fetched
FROM latest
"""

FORECAST_RUN_SQL = f"""
WITH {FEED_CTE}
SELECT coalesce(l."partition", latest."partition") AS "partition", latest.location,
       strptime(json_extract_string(v, '$.current_weather.time'), '%Y-%m-%dT%H:%M') AS time,
       json_extract(v, '$.current_weather.temperature')::DOUBLE AS temperature
FROM latest LEFT JOIN locations l ON l.location = latest.location
"""
