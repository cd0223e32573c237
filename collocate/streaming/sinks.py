"""A table written one micro-batch at a time, keyed by batch id.

``foreachBatch`` may run a batch again after a failure or restart, always
with the same batch id and the same input.  Each batch therefore overwrites
its own ``batch=<id>`` folder: a replay replaces a partial or complete
earlier attempt instead of adding to it, which makes the sink exactly-once.
Readers see only committed folders (Spark writes through a temporary
location and commits at the end of the job).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate import fs


@dataclass(frozen=True)
class BatchTable:
    root: str

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.batch_path(batch_id))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All committed batches, with a ``batch`` column."""
        if not fs.exists(spark, self.root):
            return spark.createDataFrame([], schema + ", batch bigint")
        return (spark.read.schema(schema + ", batch bigint").parquet(self.root)
                .withColumn("batch", F.col("batch").cast("bigint")))
