"""Tuning settings that control how a job is executed without affecting its results.

Each is a regular Spark config property, for example ``--conf spark.meteospark.maxGroupRows=2000000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split into chunks instead of being processed by a single task.
MAX_GROUP_ROWS = Setting("spark.meteospark.maxGroupRows", 200_000)

# Lookup tables larger than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = Setting("spark.meteospark.maxBroadcastBytes", 64 * 1024 * 1024)

# Maximum number of independent Spark actions, such as model fits, submitted concurrently.
PARALLEL_ACTIONS = Setting("spark.meteospark.parallelActions", 8)

# State store partitions per streaming aggregation. Tasks pre-aggregate their rows, so a few suffice for any input size.
STATE_PARTITIONS = Setting("spark.meteospark.statePartitions", 4)
