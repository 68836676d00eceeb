"""Input tables and intermediate tables shared by the text jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder in spark.checkpoint.dir, which every executor can reach.

    A local session without the setting gets a temporary folder; a cluster
    without it is an error, because its executors share no local disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="starloom-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


class Scratch:
    """Tables that one run writes to cut its lineage and to survive lost executors."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/text-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, frame: DataFrame, name: str) -> DataFrame:
        """Write the rows once and return them as a table read from that copy."""
        path = f"{self.root}/{name}"
        frame.write.parquet(path)
        self._written.add(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote and nothing reads any more."""
        path = f"{self.root}/{name}"
        if path in self._written:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._written.remove(path)
