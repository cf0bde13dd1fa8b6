"""Session settings for running the jobs on a cluster, and job parameters.

Jobs read their folders from the session configuration, so an entry point
needs no arguments: ``spark-submit --conf spark.marquee.tables=... ``.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TABLES_KEY = "spark.marquee.tables"
OUTPUT_KEY = "spark.marquee.output"
AS_OF_KEY = "spark.marquee.asOfYear"

# Target bytes per shuffle partition and per file split.
PARTITION_BYTES = 256 * 1024 * 1024
# Share of the input's bytes that a shuffle moves: jobs shuffle two or three
# narrow columns of the rows that they keep.
SHUFFLED_SHARE = 0.05


def cluster_settings(
    input_bytes: int,
    partition_bytes: int = PARTITION_BYTES,
    shuffled_share: float = SHUFFLED_SHARE,
) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of catalogue data.

    The initial shuffle width gives each partition about ``partition_bytes``
    of what is shuffled, some 20,000 partitions for 100 TB of input; adaptive
    execution then coalesces small partitions and splits skewed ones at run
    time.  Kryo makes checkpoints of iterative jobs cheaper to write and read.
    """
    partitions = max(200, math.ceil(input_bytes * shuffled_share / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    }


def job_folder(spark: SparkSession, key: str) -> str:
    """A folder parameter of a job, from the session configuration."""
    value = spark.conf.get(key, None)
    if not value:
        raise ValueError(f"set {key} to the folder the job should use")
    return value


def as_of_year(spark: SparkSession, default: int) -> int:
    """The job's current year: a parameter, never the clock."""
    return int(spark.conf.get(AS_OF_KEY, str(default)))
