"""Idempotent per-micro-batch snapshots for ``foreachBatch`` sinks.

A stream's derived tables are written once per micro-batch under the batch
id, and a marker is written last.  A batch replayed after a failure (same id,
same input) overwrites its own folders, and reads the state left by the last
*marked* batch before it, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchSnapshots:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def marked(self) -> list[int]:
        try:
            rows = self.spark.read.text(f"{self.root}/_done").select("batch").collect()
        except AnalysisException:
            return []
        return sorted(int(r.batch) for r in rows)

    def last_before(self, batch_id: int) -> int | None:
        done = [b for b in self.marked() if b < batch_id]
        return done[-1] if done else None

    def latest(self) -> int | None:
        done = self.marked()
        return done[-1] if done else None

    def read(self, table: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table, batch_id))

    def write(self, df: DataFrame, table: str, batch_id: int) -> str:
        path = self.path(table, batch_id)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path

    def write_once(self, df: DataFrame, table: str) -> DataFrame:
        """Write a fixed input table the first time only; later calls read it back."""
        path, marker = f"{self.root}/{table}", f"{self.root}/_done_{table}"
        try:
            self.spark.read.text(marker)
        except AnalysisException:
            df.write.mode("overwrite").parquet(path)
            (self.spark.createDataFrame([("done",)], "value string").coalesce(1)
             .write.mode("overwrite").text(marker))
        return self.spark.read.parquet(path)

    def mark(self, batch_id: int) -> None:
        (self.spark.createDataFrame([(str(batch_id),)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{self.root}/_done/batch={batch_id}"))


BUCKET_COL = "_bucket"


class BucketedState:
    """A keyed table kept as hash buckets across micro-batches.

    A batch rewrites only the buckets its keys hash to; a per-batch manifest
    maps every bucket to the batch folder that last wrote it, so untouched
    buckets are referenced, not copied, and a batch costs O(touched buckets)
    rather than O(state).
    """

    def __init__(self, snap: BatchSnapshots, table: str, key: list[str], buckets: int = 64):
        self.snap, self.table, self.key, self.buckets = snap, table, key, buckets

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.snap.root}/{self.table}/_manifest/batch={batch_id}"

    def manifest(self, batch_id: int | None) -> dict[int, str]:
        if batch_id is None:
            return {}
        rows = self.snap.spark.read.text(self._manifest_path(batch_id)).collect()
        return {int(k): v for k, v in json.loads("".join(r.value for r in rows)).items()}

    def read(self, batch_id: int | None, schema: T.StructType,
             buckets: set[int] | None = None) -> DataFrame:
        """Rows of the given buckets (all buckets when None) as of a batch."""
        spark = self.snap.spark
        by_folder: dict[str, list[int]] = {}
        for b, folder in self.manifest(batch_id).items():
            if buckets is None or b in buckets:
                by_folder.setdefault(folder, []).append(b)
        full = T.StructType(schema.fields + [T.StructField(BUCKET_COL, T.IntegerType())])
        out = spark.createDataFrame([], schema)
        for folder, bs in sorted(by_folder.items()):
            part = (spark.read.schema(full).option("basePath", folder).parquet(folder)
                    .where(F.col(BUCKET_COL).isin(bs)).select(*schema.fieldNames()))
            out = out.unionByName(part)
        return out

    def touched(self, keys: DataFrame) -> set[int]:
        """Buckets a batch's keys hash to (at most ``buckets`` values reach the driver)."""
        return {r[0] for r in keys.select(self.bucket()).distinct().collect()}

    def write(self, rows: DataFrame, batch_id: int, prev_id: int | None,
              touched: set[int]) -> None:
        """Write the new rows of the touched buckets and the batch's manifest."""
        folder = f"{self.snap.root}/{self.table}/batch={batch_id}"
        rows.withColumn(BUCKET_COL, self.bucket()).write.mode("overwrite") \
            .option("compression", "zstd").partitionBy(BUCKET_COL).parquet(folder)
        manifest = self.manifest(prev_id)
        manifest.update({b: folder for b in touched})
        (self.snap.spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string")
         .coalesce(1).write.mode("overwrite").text(self._manifest_path(batch_id)))


def file_stream(spark: SparkSession, folder: str, table_glob: str, schema: T.StructType,
                max_files_per_trigger: int = 1000) -> DataFrame:
    """Parquet tables of a folder as a stream, in arrival order, with row identity.

    A table may be one file or a folder of part files. The last letter of its
    name is written as a glob, which the stream source takes for either kind.
    """
    from starloom.sources.tables import ROW_ID, file_row_identity
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(f"{folder.rstrip('/')}/{table_glob[:-1]}[{table_glob[-1]}]"))
    return stream.select(*[F.col(f.name) for f in schema.fields],
                         file_row_identity().alias(ROW_ID))
