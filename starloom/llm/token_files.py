"""Document lengths in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from starloom.llm.storage import Scratch


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and length (bytes) of the files under a folder; nothing is read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")


def _open(path: str):
    """A random-access file, local or in any store that pyarrow knows."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, place = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return store.open_input_file(place)


def document_lengths(files: DataFrame, separator: int, token_bytes: int = 2, block_bytes: int = 1 << 24) -> DataFrame:
    """One row per document in flat files of little-endian token identifiers.

    files: path, length. Each document ends with the separator's identifier.
    Returns path, document (its number in the file, from 0), first_token
    (position in the file), n_tokens (without the separator) and ended (false
    for the tokens after a file's last separator, if any). Two separators in a
    row enclose an empty document. Empty files hold none. A file that isn't a
    whole number of tokens long raises an error.

    Files are read in blocks, each searched with one vectorised comparison. A
    document may span many blocks: running maxima and sums over the blocks'
    summaries tell where the open document of each block began, and its number.
    """
    scratch = Scratch(files.sparkSession)
    step = block_bytes // token_bytes * token_bytes
    odd = F.raise_error(F.concat(F.lit("not a whole number of tokens: "), F.col("path")))
    checked = files.where("length > 0").withColumn("length", F.when(F.col("length") % token_bytes == 0, F.col("length")).otherwise(odd.cast("long")))
    blocks = checked.withColumn("start", F.explode(F.expr(f"sequence(0L, length - 1, {step}L)")))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, start in zip(batch["path"], batch["length"], batch["start"], strict=True):
                with _open(path) as file:
                    data = file.read_at(min(step, length - start), start)
                first = start // token_bytes
                tokens = np.frombuffer(data, f"<u{token_bytes}")
                ends = np.flatnonzero(tokens == separator) + first
                if start + len(data) == length and tokens[-1] != separator:
                    ends = np.append(ends, length // token_bytes)  # the file's end closes the last document
                yield pd.DataFrame({"path": [path], "start": [start], "length": [length], "ends": [ends]})

    found = blocks.select("path", "length", "start").repartition(parts, "path", "start").mapInPandas(search, "path string, start long, length long, ends array<long>")
    found = scratch.save(found, "ends")
    earlier = W.partitionBy("path").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    summary = found.select("path", "start", F.array_max("ends").alias("last"), F.size("ends").alias("n"))
    carried = summary.select(
        "path", "start",
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("number"),
    )
    stitched = found.join(carried, ["path", "start"])
    begins = F.concat(F.array(F.col("before")), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    spans = stitched.where(F.size("ends") > 0).select("path", "length", "number", F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("ends").alias("end"))))
    return spans.select(
        "path",
        (F.col("number") + F.col("pos")).alias("document"),
        (F.col("col.begin") + 1).alias("first_token"),
        (F.col("col.end") - F.col("col.begin") - 1).alias("n_tokens"),
        (F.col("col.end") < F.col("length") / token_bytes).alias("ended"),
    )
