"""Size thresholds at which jobs switch from a fast path to a scalable one. Each can be set in the session config."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum broadcast size for a lookup table or its most frequent keys. The remainder uses a shuffle join.
BROADCAST_BYTES = Limit("spark.msgsift.maxBroadcastBytes", 64 << 20)
# Maximum size of the arrays holding a fit's values for the most frequent terms (the head). The rest stay in a table.
HEAD_BYTES = Limit("spark.msgsift.maxHeadBytes", 256 << 20)
# Maximum amount of the head to broadcast or collect at once. Several copies are held in memory during transfer.
SENT_HEAD_BYTES = Limit("spark.msgsift.maxSentHeadBytes", 32 << 20)
# Maximum total size of per-partition partial sums to collect. Above it, they are first merged with a shuffle.
COLLECTED_BYTES = Limit("spark.msgsift.maxCollectedBytes", 128 << 20)
# Approximate number of runs in a sweep that submit jobs concurrently. Reduced if the heap is too small.
CONCURRENT_RUNS = Limit("spark.msgsift.concurrentRuns", 8)
