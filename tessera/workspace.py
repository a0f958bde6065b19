"""Folders for what one run of a job writes and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.runtime import work_root


class Workspace:
    """A new folder on shared storage for one run; ``drop`` deletes parts of it early.

    Written tables cut lineage: a lost executor costs the tasks it ran, never
    the steps before the last written table.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{work_root(spark)}/tessera/runs/{job}-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return it as read back."""
        schema = df.schema
        df.write.option("compression", "zstd").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and needs no more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
