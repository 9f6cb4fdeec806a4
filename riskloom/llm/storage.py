"""Tables that a job writes between its steps.

Iterative jobs write each step as Parquet below the cluster's shared work
folder and read it back.  That cuts the lineage, so a lost executor costs only
the step that is running, and it fixes values such as generated row numbers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import work_folder


class Scratch:
    """A new folder below the shared work folder; ``save`` writes a table there and rereads it."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{work_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._count = 0

    def path(self, name: str) -> str:
        """A path below this folder that no earlier call returned."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Write ``df`` and return the written table."""
        path = self.path(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a table that this object wrote, once nothing reads it any more."""
        for file in df.inputFiles()[:1]:
            folder = file.rsplit("/", 1)[0]
            if f"/{self.root.rsplit('/', 1)[1]}/" in folder:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
