"""Size thresholds for choosing execution plans. They affect how a job runs, never its results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MEBIBYTE = 1 << 20


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast table.
BROADCAST_BYTES = IntSetting("spark.recolake.broadcastBytes", 64 * MEBIBYTE)

# A key with more rows than this is treated as a hot key and split across several tasks.
TASK_ROWS = IntSetting("spark.recolake.taskRows", 1_000_000)

# Size of each block of vectors or lists passed to a Python task.
BLOCK_BYTES = IntSetting("spark.recolake.blockBytes", 256 * MEBIBYTE)

# Above this input size, stages are built sequentially instead of concurrently.
OVERLAP_BYTES = IntSetting("spark.recolake.overlapBytes", 64 * MEBIBYTE)

# Maximum length of a rating history that is collected into a single user row for scoring.
HISTORY_ROWS = IntSetting("spark.recolake.historyRows", 50_000)
