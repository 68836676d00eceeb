"""Small numbered text files in the shared store, each written once and never changed.

The note with the highest number counts. Writing one is a single step for
readers, and two writers can't take the same number.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_END = "\n--\n"  # a note without it was cut off while being written


def _folder(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def latest_note(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The highest number taken in a folder, and the text of the last complete note."""
    files, folder = _folder(spark, path)
    if not files.exists(folder):
        return 0, None
    numbers = sorted((int(s.getPath().getName()) for s in files.listStatus(folder) if s.getPath().getName().isdigit()), reverse=True)
    for number in numbers:
        stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:09d}"))
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if text.endswith(_END):
            return numbers[0], text[: -len(_END)]
    return (numbers[0] if numbers else 0), None


def add_note(spark: SparkSession, path: str, number: int, text: str) -> None:
    """Write a note. A number that is taken is an error."""
    files, folder = _folder(spark, path)
    try:
        stream = files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:09d}"), False)
    except Py4JJavaError as error:
        raise RuntimeError(f"note {number} in {path} was written by another process") from error
    try:
        stream.write(bytearray((text + _END).encode()))
    finally:
        stream.close()
