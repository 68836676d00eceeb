r"""Fill-in-the-middle training texts, cut from seekable compressed frames.

A text is kept as independent zstandard frames, each with the number of lines
and code points before it. Only the frames that hold a cut are decompressed to
find it; the others enter the new text as they are. An output is a list of
frames too, and its frames joined are one valid zstandard stream.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

FRAMES = "array<struct<lines:bigint,chars:bigint,data:binary>>"
_ARROW_FRAMES = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))


@dataclass(frozen=True)
class MiddleRule:
    """How texts are cut and put together again.

    percent: share of documents that are cut. suffix_first: share of those
    whose suffix comes before the prefix. Both, and the cuts, follow from the
    SHA-256 of `seed:doc_id`, so reruns agree. prefix, suffix, middle: the
    markers before each part; texts that hold one of them stay as they are.
    """

    seed: int = 7
    percent: int = 100
    suffix_first: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def draw(self, doc_id: int | None) -> list[int]:
        """Four numbers below 2^32 for a document."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _compress(text: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(text.encode())


def _decompress(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


def frame_texts(docs: DataFrame, rule: MiddleRule = MiddleRule(), frame_chars: int = 1 << 16) -> DataFrame:
    r"""Store whole texts as compressed frames of at most `frame_chars` code points.

    docs: doc_id, text. Returns one row per row of docs: doc_id, n (lines, a
    last one without line end included), chars, marked (the text holds a marker
    of the rule) and frames, each with the line ends and code points before it.
    Null and empty texts have no frames.
    """

    def pack(text: str) -> tuple[int, int, bool, list[dict]]:
        frames, lines = [], 0
        for start in range(0, len(text), frame_chars):
            piece = text[start : start + frame_chars]
            frames.append({"lines": lines, "chars": start, "data": _compress(piece)})
            lines += piece.count("\n")
        marked = any(m in text for m in (rule.prefix, rule.suffix, rule.middle))
        return lines + (text[-1:] not in ("", "\n")), len(text), marked, frames

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack(t.as_py() or "") for t in batch.column("text")]
            n, chars, marked, frames = zip(*packed) if packed else ((), (), (), ())
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(chars, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, _ARROW_FRAMES)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "chars", "marked", "frames"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n long, chars long, marked boolean, frames {FRAMES}")


def _offset(frames: list[dict], cut: int, n: int, chars: int) -> int:
    """Code points before line number `cut`, decompressing at most one frame."""
    if cut in (0, n):
        return chars if cut else 0
    at = bisect_left(frames, cut, key=lambda f: f["lines"]) - 1  # the last frame with fewer line ends before it
    piece, found = _decompress(frames[at]["data"]).decode(), -1
    for _ in range(cut - frames[at]["lines"]):
        found = piece.index("\n", found + 1)
    return frames[at]["chars"] + found + 1


def _section(frames: list[dict], chars: int, start: int, stop: int) -> list[bytes]:
    """Frames of the code points from start to stop; only frames cut by an end are packed anew."""
    section = []
    for frame, end in zip(frames, [f["chars"] for f in frames[1:]] + [chars]):
        low, high = max(start, frame["chars"]), min(stop, end)
        if low >= high:
            continue
        whole = low == frame["chars"] and high == end
        section.append(frame["data"] if whole else _compress(_decompress(frame["data"]).decode()[low - frame["chars"] : high - frame["chars"]]))
    return section


def fill_in_middle(framed: DataFrame, rule: MiddleRule = MiddleRule()) -> DataFrame:
    """Cut framed texts at two line ends and put the middle last.

    framed: as frame_texts() returns it, with the same rule. Returns doc_id, n,
    form, prefix_chars, middle_chars and output (compressed frames; a marker is
    a frame of its own). form is psm (prefix, suffix, middle), spm (suffix,
    prefix, middle) or plain: an empty text, one that holds a marker, or one
    that the rule's share leaves out. Plain texts have no prefix_chars and
    middle_chars. Every row gives one row; repeated ids are cut alike.
    """
    marks = {name: _compress(getattr(rule, name)) for name in ("prefix", "suffix", "middle")}

    def cut(row: dict) -> tuple[str, int | None, int | None, list[bytes]]:
        h1, h2, h3, h4 = rule.draw(row["doc_id"])
        frames, n, chars = row["frames"], row["n"], row["chars"]
        if not chars or row["marked"] or h3 % 100 >= rule.percent:
            return "plain", None, None, [f["data"] for f in frames]
        first, second = (_offset(frames, c, n, chars) for c in sorted((h1 % (n + 1), h2 % (n + 1))))
        part = lambda name, start, stop: [marks[name], *_section(frames, chars, start, stop)]
        prefix, suffix = part("prefix", 0, first), part("suffix", second, chars)
        form, ends = ("spm", suffix + prefix) if h4 % 100 < rule.suffix_first else ("psm", prefix + suffix)
        return form, first, second - first, ends + part("middle", first, second)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [cut({name: batch.column(name)[i].as_py() for name in ("doc_id", "n", "chars", "marked", "frames")}) for i in range(batch.num_rows)]
            form, prefix, middle, output = zip(*made) if made else ((), (), (), ())
            columns = [batch.column("doc_id"), batch.column("n"), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = framed.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    return framed.select("doc_id", "n", "chars", "marked", "frames").mapInArrow(run, schema)


def original_order(output: list[bytes], form: str, rule: MiddleRule = MiddleRule()) -> list[bytes]:
    """The frames of an output in the order of the text it was made from, without the markers."""
    if form == "plain":
        return output
    names = {getattr(rule, name).encode(): name for name in ("prefix", "suffix", "middle")}
    longest = max(map(len, names))
    parts, current = {name: [] for name in names.values()}, ""
    for frame in output:
        marker = names.get(_decompress(frame)) if zstandard.frame_content_size(frame) <= longest else None
        if marker:
            current = marker
        else:
            parts[current].append(frame)
    return parts["prefix"] + parts["middle"] + parts["suffix"]


def read_texts(made: DataFrame, rule: MiddleRule = MiddleRule()) -> DataFrame:
    """Texts of fill_in_middle(): doc_id, output (the training text) and restored (the text it was made from)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = lambda frames: b"".join(map(_decompress, frames)).decode()
        for batch in batches:
            rows = list(zip(batch.column("output").to_pylist(), batch.column("form").to_pylist()))
            texts = [pa.array([join(o) for o, _ in rows], pa.string()), pa.array([join(original_order(o, f, rule)) for o, f in rows], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *texts], names=["doc_id", "output", "restored"])

    id_type = made.schema["doc_id"].dataType.simpleString()
    return made.select("doc_id", "form", "output").mapInArrow(run, f"doc_id {id_type}, output string, restored string")


def middle_digests(made: DataFrame, rule: MiddleRule = MiddleRule()) -> DataFrame:
    """SHA-256 of every output and of the text restored from it, read frame by frame.

    Returns the columns of fill_in_middle() with output_sha256 and
    restored_sha256 in place of output. A text is never held decompressed.
    """

    def digest(frames: list[bytes]) -> str:
        state = hashlib.sha256()
        for frame in frames:
            state.update(_decompress(frame))
        return state.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(o.as_py(), f.as_py()) for o, f in zip(batch.column("output"), batch.column("form"))]
            digests = [pa.array([digest(o) for o, _ in rows], pa.string()), pa.array([digest(original_order(o, f, rule)) for o, f in rows], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *digests], names=[*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    kept = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")
    id_type = made.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
