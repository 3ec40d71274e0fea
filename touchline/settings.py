"""Size thresholds that control partitioning and retention. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Ordered groups with fewer rows than this run in a single task, since the overhead of splitting outweighs the gain.
MIN_BLOCK_ROWS = Setting("spark.touchline.minBlockRows", 50_000)

# A rating pool with more matches than this is replayed in time slices of about this size.
REPLAY_SLICE_ROWS = Setting("spark.touchline.replaySliceRows", 2_000_000)

# Distributed contraction of the match graph continues until it has at most this many edges.
LOCAL_GRAPH_EDGES = Setting("spark.touchline.localGraphEdges", 1_000_000)

# When training a large random forest, a subtree with at most this many sampled rows is completed in a single task.
BRANCH_ROWS = Setting("spark.touchline.branchRows", 1_000_000)

# Broadcast threshold: a table is broadcast if a size check finds it is at most this many bytes.
BROADCAST_BYTES = Setting("spark.touchline.broadcastBytes", 32 * 2**20)

# Output versions up to this many commits old stay readable. A process deletes only its own older versions.
RETAINED_VERSIONS = Setting("spark.touchline.keptVersions", 100)

# A quoted field longer than this is treated as an unterminated quote, and its file is rejected.
MAX_RECORD_BYTES = Setting("spark.touchline.maxRecordBytes", 64 * 2**20)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
