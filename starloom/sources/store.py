"""Warehouse storage: immutable Parquet segments and run manifests.

Parquet has no row-level MERGE, so every table state is a list of immutable
*segments* (Parquet folders, optionally narrowed to one partition value).  A
run writes only new segments under its own folder and then commits a small
manifest naming, per table, the segments that make up the table after the
run.  Consequences:

* a row is written once: when its version ends, the ended version is added to
  the closed segments, and readers leave out the old copy by its key;
* a run that stops midway is simply rerun: it overwrites its own folders and
  commits the same manifest, so the state after a retry is the same;
* a committed run is never redone: asking for it again returns its manifest.

Segments of a table are split into ``current`` (live versions) and ``closed``
(ended versions), so merges read live rows only.

A warehouse also remembers which committed run is its present state, so that a
load in a new process goes on from there, whatever has changed in the sources.

The store lives in the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import sized_broadcast
from starloom.sources.notes import add_note, latest_note
from starloom.sources.tables import Sources

CLASS_COL = "_class"
FILE_COL = "_file"
SPAN_COL = "_span"
# Folders that a writing task fills side by side. At Spark's default of 0 it
# first sorts all its rows by folder, which spills once they outgrow its memory.
OPEN_FOLDERS = ("spark.sql.maxConcurrentOutputFileWriters", 32)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for warehouse state, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def stable_id(*parts: object, size: int = 12) -> str:
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:size]


@dataclass
class TableState:
    """Segments of one table: live rows, closed history, fixed rows, and the
    next free surrogate key (for tables that issue them).

    ``fixed`` rows (placeholders) are carried forward unchanged and never
    take part in a merge.  ``ended`` lists closed segments whose rows still have
    a live copy: (segment, how many of the current segments it applies to, rows).
    ``span`` is the width of the key ranges the live rows are partitioned by.
    """

    current: list[str] = field(default_factory=list)
    closed: list[str] = field(default_factory=list)
    fixed: list[str] = field(default_factory=list)
    next_key: int = 1
    ended: list[tuple[str, int, int]] = field(default_factory=list)
    span: int = 0
    # Segments holding the rows this run opened (new versions and new keys);
    # run-local, so not part of a table's identity.
    changed: list[str] = field(default_factory=list, compare=False)
    changed_rows: int = field(default=0, compare=False)

    def to_json(self) -> dict:
        return asdict(self)

    @staticmethod
    def from_json(d: dict) -> "TableState":
        return TableState(**{**d, "ended": [tuple(e) for e in d["ended"]]})

    def unchanged(self) -> "TableState":
        """The same table, carried into a run that opens no rows in it."""
        return replace(self, changed=[], changed_rows=0)

    def after(self, opened: list[str], rows: int, closed: str | None, ended: int) -> "TableState":
        """The table once a run has opened rows and ended others, which ``closed`` holds."""
        return replace(
            self, current=self.current + opened, changed=opened, changed_rows=rows,
            closed=self.closed + ([closed] if closed else []),
            ended=self.ended + ([(closed, len(self.current), ended)] if ended else []))


@dataclass
class State:
    """The committed state of the warehouse after one run."""

    run_id: str
    meta: dict
    tables: dict[str, TableState]

    def to_json(self) -> str:
        return json.dumps({"run_id": self.run_id, "meta": self.meta,
                           "tables": {k: v.to_json() for k, v in self.tables.items()}},
                          sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "State":
        d = json.loads(text)
        return State(d["run_id"], d["meta"],
                     {k: TableState.from_json(v) for k, v in d["tables"].items()})

    def with_tables(self, run_id: str, meta: dict, updates: dict[str, TableState]) -> "State":
        tables = dict(self.tables)
        tables.update(updates)
        return State(run_id, meta, tables)


EMPTY_STATE = State("empty", {}, {})


class Warehouse:
    """A warehouse rooted at one folder of the shared store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        if spark.conf.get(OPEN_FOLDERS[0], "0") == "0":
            spark.conf.set(*OPEN_FOLDERS)
        self._manifests: dict[str, State] = {}
        self.present: dict = {}
        self.refresh()

    # -- the present state --------------------------------------------------------

    def refresh(self) -> None:
        """Read again what the warehouse's present state is, as another process may have moved it."""
        known = json.loads(latest_note(self.spark, f"{self.root}/present")[1] or "{}")
        if known.get("generation", 0) != self.present.get("generation", 0):
            self._manifests.clear()
        self.present = known

    def move(self, **changes: object) -> None:
        """Change the present state in one step: ``run``, ``segments`` or ``generation``.

        Readers see all changes or none. If another process moved the
        warehouse since it was last read here, this is an error.
        """
        number, text = latest_note(self.spark, f"{self.root}/present")
        if json.loads(text or "{}") != self.present:
            raise RuntimeError("another process has changed the warehouse; refresh it and repeat the load")
        following = {**self.present, **changes}
        add_note(self.spark, f"{self.root}/present", number + 1, json.dumps(following, sort_keys=True))
        if "generation" in changes:
            self._manifests.clear()
        self.present = following

    def next_generation(self) -> "Warehouse":
        """The empty warehouse that a rebuild fills before this one moves there."""
        fresh = Warehouse(self.spark, self.root)
        fresh.present = {"generation": self.present.get("generation", 0) + 1}
        return fresh

    @property
    def outdated(self) -> list[str]:
        """Folders of earlier generations, which no job reads any more."""
        return [f"{self.root}/runs-{n}" for n in range(self.present.get("generation", 0))]

    @property
    def head(self) -> State | None:
        """The state that the last load left, or None before the first load."""
        run = self.present.get("run")
        return self.committed(run) if run else None

    @classmethod
    def in_checkpoint_dir(cls, spark: SparkSession, name: str) -> "Warehouse":
        return cls(spark, f"{checkpoint_root(spark)}/starloom/{name}")

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str | Sources) -> "Warehouse":
        """One warehouse per source and library version, inside the shared store.

        Runs are found again by their inputs, so the library version is part
        of the name: a changed rule never reuses state built by an older one.
        """
        from starloom import __version__

        src = str(source_dir).rstrip("/")
        if "://" not in src:
            src = os.path.abspath(src)
        return cls.in_checkpoint_dir(spark, f"wh-{__version__}-{stable_id(src)}")

    # -- paths and writes -------------------------------------------------------

    def run_dir(self, run_id: str) -> str:
        """A run's folder. A rebuilt warehouse starts a new generation and finds no older run."""
        return f"{self.root}/runs-{self.present.get('generation', 0)}/{run_id}"

    def write(self, df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def define_table(self, path: str, schema: T.StructType) -> str:
        """Create an empty table with a declared schema (no rows, schema kept)."""
        return self.write(self.spark.createDataFrame([], schema), path)

    def write_classified(self, df: DataFrame, path: str) -> str:
        """Write a frame carrying ``_class`` as one folder partitioned by class."""
        return self.write(df, path, [CLASS_COL])

    # -- reads ------------------------------------------------------------------

    def read_segments(self, segments: list[str], schema: T.StructType,
                      with_file: bool = False) -> DataFrame:
        """Union of segments; ``path#value`` narrows a classified folder.

        ``with_file`` adds the path of the file each row was read from.
        """
        frames = []
        cols = [F.col(f.name) for f in schema.fields]
        if with_file:
            cols.append(F.col("_metadata.file_path").alias(FILE_COL))
        for seg in segments:
            path, _, cls = seg.partition("#")
            if cls:
                full = T.StructType(schema.fields + [T.StructField(CLASS_COL, T.StringType())])
                df = (self.spark.read.schema(full).option("basePath", path).parquet(path)
                      .where(F.col(CLASS_COL) == cls))
            else:
                df = self.spark.read.schema(schema).parquet(path)
            frames.append(df.select(*cols))
        if not frames:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn(FILE_COL, F.lit(None).cast("string")) if with_file else empty
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_live(self, table: TableState, schema: T.StructType, key: Sequence[str] = (),
                  with_file: bool = False, spans: Sequence[int] | None = None,
                  near: DataFrame | None = None) -> DataFrame:
        """The live rows of a table: its current segments without the rows ended since.

        An ended key hides the rows of the segments that were there when it
        ended, and not the version that took its place. ``spans`` narrows the
        read to some key ranges, and ``near``, which holds some of the key's
        columns, to its records; other rows are dropped before anything else.
        """
        def wanted(df: DataFrame) -> DataFrame:
            return df if near is None else df.join(near, near.columns, "left_semi").select(*df.columns)

        if not table.ended and spans is None:
            return wanted(self.read_segments(table.current, schema, with_file))
        marked = T.StructType([*schema.fields, *([T.StructField(SPAN_COL, T.LongType())] if spans is not None else [])])

        def part(segments: list[str], numbers: list[int], mark: str, files: bool = False) -> DataFrame:
            frames = [self.read_segments([s], marked, files).withColumn(mark, F.lit(n))
                      for s, n in zip(segments, numbers)]
            out = reduce(DataFrame.unionByName, frames)
            return wanted(out if spans is None else out.where(F.col(SPAN_COL).isin(list(spans))))

        if not table.current:
            return self.read_segments([], schema, with_file)
        rows = part(table.current, list(range(len(table.current))), "_segment", with_file)
        if table.ended:
            gone = part([e[0] for e in table.ended], [e[1] for e in table.ended], "_before")
            gone = gone.select(*[F.col(k).alias(f"_gone_{k}") for k in key], "_before")
            gone = sized_broadcast(gone, rows=sum(e[2] for e in table.ended))
            same = [rows[k].eqNullSafe(gone[f"_gone_{k}"]) for k in key]
            rows = rows.join(gone, [*same, rows["_segment"] < gone["_before"]], "left_anti")
        return rows.select(*schema.names, *([FILE_COL] if with_file else []))

    def class_counts(self, path: str) -> dict[str, int]:
        """Rows per class of a classified folder, read from the partition column alone."""
        schema = T.StructType([T.StructField(CLASS_COL, T.StringType())])
        rows = self.spark.read.schema(schema).parquet(path).groupBy(CLASS_COL).count().collect()
        return {r[CLASS_COL]: r["count"] for r in rows}

    # -- manifests -----------------------------------------------------------------

    def committed(self, run_id: str) -> State | None:
        """The state a run left, or None if it never finished."""
        if run_id not in self._manifests:
            text = latest_note(self.spark, f"{self.run_dir(run_id)}/_manifest")[1]
            if text is None:
                return None
            self._manifests[run_id] = State.from_json(text)
        return self._manifests[run_id]

    def commit(self, state: State) -> State:
        """Mark a run complete; called only after every write of the run.

        Committing a run again replaces its state in one step, for a run whose
        tables were stored anew.
        """
        folder = f"{self.run_dir(state.run_id)}/_manifest"
        add_note(self.spark, folder, latest_note(self.spark, folder)[0] + 1, state.to_json())
        self._manifests[state.run_id] = state
        return state
