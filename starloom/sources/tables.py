"""Reading source extracts with their declared schemas.

Sources arrive as one Parquet dataset per table (``<source_dir>/<name>.parquet``).
Each scan also yields a stable row identity taken from the file scan itself
(file and row position), used only to tell exact copies apart when
duplicates are split; it survives task retries because it is a property of
the input files, not of task scheduling.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.schemas import ENTITIES

ROW_ID = "_row_id"


@dataclass(frozen=True)
class Sources:
    """A source folder whose entities take further rows from other tables in it.

    ``added`` pairs an entity with such a table, which has the entity's columns.
    """

    folder: str
    added: tuple[tuple[str, str], ...] = ()

    def __str__(self) -> str:
        return "+".join([self.folder, *(f"{entity}:{table}" for entity, table in self.added)])


def folder_of(source: str | Sources) -> str:
    return source.folder if isinstance(source, Sources) else source


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def file_row_identity() -> Column:
    """A struct unique per input row: hash of the file path and row index."""
    return F.struct(
        F.xxhash64(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               with_row_id: bool = False) -> DataFrame:
    """Read a Parquet table with an explicit schema (no inference).

    A declared column the files lack (such as a change date an extract does
    not carry yet) reads as NULL, which is how audit columns are added.
    """
    df = spark.read.schema(schema).parquet(path)
    cols = [F.col(f.name) for f in schema.fields]
    if with_row_id:
        cols.append(file_row_identity().alias(ROW_ID))
    return df.select(*cols)


def read_source(spark: SparkSession, source: str | Sources, entity: str,
                with_row_id: bool = False) -> DataFrame:
    """Read one source entity (``orders``, ``customers`` ...) as declared."""
    spec = ENTITIES[entity]
    added = [t for e, t in source.added if e == entity] if isinstance(source, Sources) else []
    return reduce(DataFrame.unionByName, [
        read_table(spark, source_path(folder_of(source), t), spec.schema, with_row_id) for t in (spec.source, *added)])


# Up to this many source files are listed one by one; more are listed by a Spark job.
LISTED_FILES = 500


def source_fingerprint(spark: SparkSession, source: str | Sources) -> str:
    """Changes when a source file is added, removed or rewritten; reads only file listings."""
    pattern = f"{folder_of(source).rstrip('/')}/src_*.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = list(files.globStatus(path) or [])
    found += [f for d in found if d.isDirectory() for f in files.listStatus(d.getPath())]
    if len(found) <= LISTED_FILES and not any(f.isDirectory() for f in found if str(f.getPath().getParent()).endswith(".parquet")):
        seen = sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found if not f.isDirectory())
        return hashlib.sha1(repr(seen).encode()).hexdigest()[:16]
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    return "-".join(map(str, listed.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()))


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add a row identity to a frame that has none (e.g. built in memory).

    The id is assigned before any shuffle, so it is reproducible for the same
    input partitioning.
    """
    if ROW_ID in df.columns:
        return df
    return df.withColumn(
        ROW_ID,
        F.struct(F.spark_partition_id().cast("long").alias("file"),
                 F.monotonically_increasing_id().alias("row")),
    )
