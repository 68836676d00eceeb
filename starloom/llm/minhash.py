"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import Scratch
from starloom.operators.joins import BROADCAST_BYTES, sized_broadcast

SKETCH_WORDS = 8  # 64-bit words of an odd sketch
SKETCH_BITS = 64 * SKETCH_WORDS
FEW_LINKS = 100  # a pivot pass that finds no more than this hands over to the comparison of the remaining pairs
CHUNK = 1024  # shingles hashed at once, which bounds the memory a long text takes


@dataclass(frozen=True)
class NearDuplicateRule:
    """What counts as a near copy, and how candidates are searched.

    Two texts are linked when their sets of `width`-word shingles have a
    Jaccard similarity of at least `percent` / 100. With 32 bands of 6 rows a
    pair at 0.8 misses every band with a probability of 0.00006.
    """

    width: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6
    block: int = 500  # texts of a large cluster that one task compares with as many others

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    @property
    def most_odd_bits(self) -> int:
        """Odd bits at an estimated similarity 0.13 under the threshold.

        The estimate of a pair at the threshold has a standard deviation of
        about 0.032, so fewer true pairs are lost here than by the bands.
        """
        differing = 2 * self.samples * (1.13 - self.percent / 100)
        return round(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are separated by ASCII white space and compared without ASCII case.
    A text of fewer words than `width` has its whole sequence as one shingle;
    one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = _mixed(shingles + hashed[i : i + len(shingles)])
    return np.unique(shingles)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def minhash_samples(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of the set under each of `count` hash functions."""
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, count, dtype=np.uint32)
    low = np.full(count, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), CHUNK):
        hashed = values[start : start + CHUNK, None] * factor + shift
        np.minimum(low, hashed.min(axis=0), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples: each flips one bit, so equal samples cancel in an XOR."""
    place = _mixed(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32)))
    odd = np.bincount((place >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray, rule: NearDuplicateRule) -> np.ndarray:
    """One 64-bit key per band; texts that share a key are candidates."""
    key = np.arange(rule.bands, dtype=np.uint64)
    for column in samples.reshape(rule.bands, rule.rows).T:
        key = _mixed(key + column.astype(np.uint64))
    return key.view(np.int64)


def sketch(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """doc_id, n_shingles, set_id (digest of the set, null if empty), bands and odd sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands, odds = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), rule.width)
                sizes.append(len(shingles))
                if len(shingles):
                    samples = minhash_samples(shingles, rule.samples)
                    sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    bands.append(band_keys(samples, rule))
                    odds.append(odd_sketch(samples))
                else:
                    sets.append(None), bands.append(None), odds.append(None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, longs), pa.array(odds, longs)],
                names=["doc_id", "n_shingles", "set_id", "bands", "odd"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, bands array<long>, odd array<long>"
    )


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and the full shingle set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _odd_bits(left: str, right: str) -> str:
    return " + ".join(f"bit_count({left}[{i}] ^ {right}[{i}])" for i in range(SKETCH_WORDS))


def similar_texts(pairs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The pairs (a, b) whose texts, left and right, have full shingle sets that reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (shingle_set(text.as_py(), rule.width) for text in (left, right))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= rule.percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def confirmed_links(pairs: DataFrame, docs: DataFrame, rule: NearDuplicateRule, scratch: Scratch, name: str) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold.

    Texts travel to their pair instead of shingle sets, as they take a fraction of the space.
    """
    pairs = scratch.save(pairs, f"{name}-pairs")
    wanted = sized_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = scratch.save(docs.join(wanted, "doc_id", "left_semi"), f"{name}-texts")
    few = sized_broadcast(pairs)
    left = texts.join(few, F.col("doc_id") == F.col("a")).select("a", "b", F.col("text").alias("left"))
    right = texts.join(few, F.col("doc_id") == F.col("b")).select("a", "b", F.col("text").alias("right"))
    links = scratch.save(similar_texts(left.join(right, ["a", "b"]), rule), f"{name}-links")
    scratch.drop(f"{name}-texts")
    scratch.drop(f"{name}-pairs")
    return links


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """Group documents that near copies connect.

    docs: doc_id (unique) and text; other columns are ignored. Returns doc_id,
    n_shingles (size of the shingle set), component_id (smallest doc_id
    reachable over links) and kept (true for that smallest document). Null and
    empty texts have no shingles and stay alone; an empty table gives no rows.

    Exact copies are folded into one representative first. Representatives
    that share a band key are candidates. Each is compared with one pivot of
    its bucket, which joins a large group of near copies with a linear number
    of pairs. Passes with other pivots follow while they find links. Only what
    then still lies in different components of a bucket is compared pair by
    pair, so no link between components is missed. Odd sketches discard pairs that are clearly too different; full
    sets decide the rest.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.save(sketch(docs, rule), "sketches")
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("rep"))
    classes = scratch.save(classes, "classes")
    reps = sketches.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    odd = scratch.save(reps.select("doc_id", "odd"), "odd")
    keys = scratch.save(reps.select("doc_id", F.explode("bands").alias("bucket")), "keys")
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = scratch.save(keys.join(shared.hint("merge"), "bucket"), "members")
    scratch.drop("keys")

    roots = members.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("root")).limit(0)
    links, step, pivots_help = roots.toDF("a", "b"), 0, True
    while True:
        placed = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        placed = placed.select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
        if pivots_help:
            found = confirmed_links(_pivot_pairs(placed, odd, step, rule), docs, rule, scratch, f"step{step}")
        else:
            found = _remaining_links(placed, odd, docs, rule, scratch)
        n_found = found.count()
        if n_found:
            links = links.unionByName(found)
            roots = connected_components(links, scratch, f"roots{step}")
        if not pivots_help:
            break
        pivots_help = n_found > FEW_LINKS
        step += 1

    found = sketches.join(classes, "set_id", "left").join(roots, F.col("rep") == F.col("node"), "left")
    component = F.coalesce("root", "rep", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _pivot_pairs(placed: DataFrame, odd: DataFrame, step: int, rule: NearDuplicateRule) -> DataFrame:
    """Each bucket member with the bucket's pivot, where they aren't connected yet."""
    order = F.struct(F.xxhash64("doc_id", F.lit(step)).alias("order"), F.col("doc_id").alias("b"), F.col("root").alias("pivot_root"))
    pivots = placed.groupBy("bucket").agg(F.min(order).alias("pivot")).select("bucket", "pivot.b", "pivot.pivot_root")
    pairs = placed.join(pivots, "bucket").where("root <> pivot_root")
    pairs = pairs.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
    left, right = (odd.select(F.col("doc_id").alias(c), F.col("odd").alias(f"odd_{c}")) for c in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").where(f"{_odd_bits('odd_a', 'odd_b')} <= {rule.most_odd_bits}").select("a", "b")


def _remaining_links(placed: DataFrame, odd: DataFrame, docs: DataFrame, rule: NearDuplicateRule, scratch: Scratch) -> DataFrame:
    """Links inside a bucket between different components.

    First only rows with a similar odd sketch in another component of their
    bucket are kept. Buckets that share such a document form a cluster, so each
    shingle set is sent to one place, unless the cluster is large, as with form
    letters that are all a little too different: its pairs are dealt out by the
    blocks of both texts. The last join tests the pairs and puts out only
    confirmed links.
    """
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rows = scratch.save(placed.join(mixed.select("bucket"), "bucket").join(odd, "doc_id"), "mixed")
    similar = f"x.bucket = y.bucket and x.root <> y.root and {_odd_bits('x.odd', 'y.odd')} <= {rule.most_odd_bits}"
    close = scratch.save(rows.alias("x").join(rows.alias("y"), F.expr(similar), "left_semi"), "close")
    low = close.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    clusters = connected_components(close.join(low, "bucket").select(F.col("doc_id").alias("a"), "b"), scratch, "clusters")
    rows = close.select("doc_id", "root", "odd").distinct().join(clusters.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")), "doc_id", "left")
    rows = scratch.save(rows.withColumn("cluster", F.coalesce("cluster", "doc_id")), "clustered")
    sizes = rows.groupBy("cluster").agg(F.ceil(F.count("*") / rule.block).cast("int").alias("blocks")).where("blocks > 1")
    rows = sized_broadcast(rows.join(sizes, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))), BROADCAST_BYTES // 4)  # sketches are wide
    sets = shingle_sets(docs.join(sized_broadcast(close.select("doc_id").distinct()), "doc_id", "left_semi"), rule.width)
    full = scratch.save(sets.join(rows, "doc_id"), "close-sets")
    common = "size(array_intersect(x.shingles, y.shingles))"
    linked = f"{100 + rule.percent} * {common} >= {rule.percent} * (size(x.shingles) + size(y.shingles))"
    own, every = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left, right = full.select("*", own.alias("i"), every.alias("j")), full.select("*", every.alias("i"), own.alias("j"))
    similar = f"x.cluster = y.cluster and x.i = y.i and x.j = y.j and x.root < y.root and {_odd_bits('x.odd', 'y.odd')} <= {rule.most_odd_bits} and {linked}"
    pairs = left.alias("x").join(right.alias("y").hint("merge"), F.expr(similar))  # shingle sets are too large to broadcast
    return scratch.save(pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")), "remaining-links")
