"""Session settings recommended for large inputs.

Results never depend on these; they only shape the physical execution. ``recommended_settings``
returns them so a deployment can pass them to ``SparkSession.builder.config`` or spark-submit.

* Adaptive execution re-plans each stage from the sizes actually shuffled: it merges small
  shuffle partitions, turns a sort-merge join into a broadcast join when one side turns out small
  (for example the chosen latest snapshot per location), and splits a skewed partition, such as
  the one holding a title repeated on a third of all rows in the topic join, into several tasks.
* Many initial shuffle partitions (adaptive execution coalesces them) keep each task's share of
  a large label aggregate or feed window within memory; the advisory size sets the target.
* Larger scan splits suit the wide export and the feed log.
"""

from __future__ import annotations


def recommended_settings(cores: int) -> dict[str, str]:
    """Settings for a cluster with ``cores`` executor cores in total."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(max(200, cores * 4)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    }


def apply(builder, cores: int):
    """Add the recommended settings to a ``SparkSession.builder``."""
    for key, value in recommended_settings(cores).items():
        builder = builder.config(key, value)
    return builder
