"""Near-duplicate vectors by a neighbour graph that NN-descent refines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from starloom.llm.components import connected_components
from starloom.llm.storage import Scratch

EDGE = "a long, b long, cosine double"


@dataclass(frozen=True)
class NeighbourSearch:
    """Threshold and effort of the search.

    neighbours: length of the lists; orders: random orderings that seed them;
    reach: following rows of an ordering that a row is compared with; settled:
    share of nodes that may still gain a link when refinement ends; recall:
    share of links an audit must find, else the search starts over with twice
    the lists and orderings; audited: vectors the audit compares with all rows;
    block: members of a component compared at once.
    """

    cosine: float = 0.93
    neighbours: int = 8
    orders: int = 8
    reach: int = 16
    settled: float = 0.01
    recall: float = 0.98
    audited: int = 500
    block: int = 2048


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, space (label and dimension) and unit vector of the rows that can link."""
    number = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(number, F.lit(0.0), lambda s, x: s + x * x))
    odd = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(odd, F.lit(True)))
    space = F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), space.alias("space"), number.alias("v"), norm.alias("norm"))
    return rows.where("norm > 0 and norm < double('infinity')").select("vec_id", "space", F.transform("v", lambda x: x / F.col("norm")).alias("v"))


def near_duplicate_vectors(vectors: DataFrame, search: NeighbourSearch = NeighbourSearch()) -> DataFrame:
    """Link vectors of equal label whose cosine reaches the threshold.

    vectors: vec_id (unique), label, embedding. Returns vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable), kept
    (true for that smallest vector) and recall (of the audit). Null labels, and
    vectors that are null, zero or hold null or non-finite numbers, have no
    links. Vectors of different length are never compared. An empty table gives
    no rows.

    Equal vectors are folded into one node first. Random orderings seed the
    neighbour lists, and rounds of comparing neighbours of a common neighbour
    improve them. Edges over the threshold form components. Lists full of such
    edges are too short to hold them all, so components with such lists are also
    compared with each other, and links are counted over whole components, block
    by block. Raises RuntimeError when the audit still misses too many links
    after the last try.
    """
    scratch = Scratch(vectors.sparkSession)
    usable = scratch.save(usable_vectors(vectors), "usable")
    classes = scratch.save(usable.groupBy("space", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "classes")
    neighbours, orders = search.neighbours, search.orders
    n_nodes = classes.count()
    for attempt in range(4):
        edges = _refined(classes, neighbours, orders, search, scratch, f"try{attempt}", n_nodes)
        links = edges.where(F.col("cosine") >= search.cosine)
        roots = connected_components(links, scratch, f"roots{attempt}")
        placed = classes.join(roots.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
        placed = scratch.save(placed.select("node", "space", "v", "copies", F.coalesce("root", "node").alias("root")), f"placed{attempt}")
        full = links.groupBy("a").count().where(F.col("count") >= neighbours).select(F.col("a").alias("node"))
        placed = _joined_components(placed, full, search, scratch, f"joined{attempt}")
        recall = audit_recall(placed, search)
        if recall >= search.recall:
            break
        neighbours, orders = 2 * neighbours, 2 * orders
    else:
        raise RuntimeError(f"the search found {recall:.4f} of the audited links, fewer than {search.recall}")
    counts = _count_links(placed, search)
    nodes = placed.join(counts.withColumnRenamed("node", "counted"), F.col("node") == F.col("counted"), "left")
    nodes = nodes.select("space", "v", "root", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    found = usable.join(nodes, ["space", "v"]).select(F.col("vec_id").alias("id"), "n_links", "root")
    component = F.coalesce("root", F.col("vec_id").cast("long"))
    return (
        vectors.select("vec_id")
        .join(found, F.col("vec_id") == F.col("id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"), F.lit(recall).alias("recall"))
    )


def _refined(nodes: DataFrame, neighbours: int, orders: int, search: NeighbourSearch, scratch: Scratch, name: str, n_nodes: int) -> DataFrame:
    """Neighbour lists (a, b, cosine) after seeding and refinement."""
    lists = scratch.save(_nearest(_seeds(nodes, neighbours, orders, search.reach), neighbours), f"{name}-0")
    vector = nodes.select(F.col("node").alias("b"), "v")
    step = 0
    while True:
        offers = _compare_neighbours(lists, vector)
        following = scratch.save(_nearest(lists.unionByName(offers), neighbours), f"{name}-{step + 1}")
        close = following.where(F.col("cosine") >= search.cosine)
        changed = close.join(lists, ["a", "b"], "left_anti").select("a").distinct().count()
        scratch.drop(f"{name}-{step}")
        lists, step = following, step + 1
        if changed <= search.settled * n_nodes:
            return lists


def _nearest(edges: DataFrame, neighbours: int) -> DataFrame:
    """Each node's closest neighbours, from edges in either direction."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    rank = F.row_number().over(W.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return both.withColumn("rank", rank).where(F.col("rank") <= neighbours).drop("rank")


def _compare_neighbours(lists: DataFrame, vector: DataFrame) -> DataFrame:
    """Pairs of neighbours of a common node, with their cosine; the closer half of each node's pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            members, count = near.flatten(), near.value_lengths().to_numpy(zero_copy_only=False)
            ids, vectors = members.field("b").to_numpy(), members.field("v")
            size = vectors.value_lengths().to_numpy(zero_copy_only=False)
            numbers, begins = vectors.flatten().to_numpy(), np.cumsum(size) - size
            first = np.cumsum(count) - count
            found = [np.empty((0, 3))]
            for k, d in {*zip(count.tolist(), size[first].tolist(), strict=True)}:
                if k < 2:
                    continue
                member = first[(count == k) & (size[first] == d)][:, None] + np.arange(k)
                v = numbers[begins[member][:, :, None] + np.arange(d)]
                i, j = np.triu_indices(k, 1)
                cosine = (v @ v.transpose(0, 2, 1))[:, i, j]
                best = np.argpartition(-cosine, (len(i) - 1) // 2, axis=1)[:, : (len(i) + 1) // 2]
                row = np.arange(len(member))[:, None]
                found.append(np.stack([member[row, i[best]], member[row, j[best]], cosine[row, best]], axis=-1).reshape(-1, 3))
            a, b, cosine = np.concatenate(found).T
            yield _edges(ids[a.astype(np.int64)], ids[b.astype(np.int64)], cosine)

    gathered = lists.join(vector, "b").groupBy("a").agg(F.collect_list(F.struct("b", "v")).alias("near"))  # lists are short
    return gathered.select("near").mapInArrow(run, EDGE)


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine, pa.float64())], names=["a", "b", "cosine"])


def _seeds(nodes: DataFrame, neighbours: int, orders: int, reach: int) -> DataFrame:
    """Compare rows that lie close together when sorted by the signs of random projections."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["v"].map(len)):
                planes = np.random.default_rng(size).standard_normal((size, orders * 31))
                signs = (np.stack(same["v"].to_numpy()) @ planes > 0).reshape(len(same), orders, 31)
                keys = signs @ (1 << np.arange(30, -1, -1, dtype=np.int64))
                for order in range(orders):
                    yield same.assign(place=keys[:, order], turn=order)

    taken = min(neighbours // 2, reach)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = rows.tail(reach)
            for _, same in rows.groupby(["turn", "space"]):
                ids, v = same["node"].to_numpy(), np.stack(same["v"].to_numpy())
                cosine = np.full((len(ids), reach), -2.0)
                for ahead in range(1, min(reach + 1, len(ids))):
                    cosine[:-ahead, ahead - 1] = np.einsum("ij,ij->i", v[:-ahead], v[ahead:])
                best = np.argpartition(-cosine, taken - 1, axis=1)[:, :taken]
                row, ahead = np.repeat(np.arange(len(ids)), best.shape[1]), best.ravel()
                real = cosine[row, ahead] > -2
                row, ahead = row[real], ahead[real]
                yield pd.DataFrame({"a": ids[row], "b": ids[row + ahead + 1], "cosine": cosine[row, ahead]})

    rows = nodes.select("node", "space", "v").mapInPandas(keyed, "node long, space string, v array<double>, place long, turn int")
    parts = max(8, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartitionByRange(parts, "turn", "space", "place", "node").sortWithinPartitions("turn", "space", "place", "node").mapInPandas(compared, EDGE)


def _joined_components(placed: DataFrame, full: DataFrame, search: NeighbourSearch, scratch: Scratch, name: str) -> DataFrame:
    """The nodes with components joined that have a link between nodes with full lists.

    A link with a node whose list has room is in that list already. A component
    lies within an angle around one of its nodes, so most pairs of components
    are too far apart to hold a link; only the others are compared node by node.
    """
    dense = scratch.save(placed.join(full, "node").select("root", "space", "node", "v"), f"{name}-dense")
    centres = dense.groupBy("root").agg(F.min("node").alias("node")).join(dense.select("node", F.col("v").alias("centre")), "node").drop("node")
    cosine = F.aggregate(F.zip_with("v", "centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    extent = dense.join(centres, "root").groupBy("root", "space").agg(F.max(angle).alias("angle"), F.ceil(F.count("*") / search.block).cast("int").alias("parts"))
    spheres = scratch.save(extent.join(centres, "root"), f"{name}-spheres")
    if spheres.count() < 2:
        return placed
    limit = float(np.arccos(search.cosine)) + 1e-6

    def close(group: pd.DataFrame) -> pd.DataFrame:
        left, right = _sides(group)
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": [], "a_parts": [], "b_parts": []})
        apart = np.arccos(np.clip(np.stack(left["centre"].to_numpy()) @ np.stack(right["centre"].to_numpy()).T, -1, 1))
        near = apart <= limit + left["angle"].to_numpy()[:, None] + right["angle"].to_numpy()
        if left is right:
            near = np.triu(near, 1)
        i, j = np.nonzero(near)
        return pd.DataFrame({"a": left["root"].to_numpy()[i], "b": right["root"].to_numpy()[j], "a_parts": left["parts"].to_numpy()[i], "b_parts": right["parts"].to_numpy()[j]})

    pairs = _block_pairs(spheres, "space", "root", search.block).groupBy("space", "i", "j").applyInPandas(close, "a long, b long, a_parts int, b_parts int")
    pairs = scratch.save(pairs, f"{name}-pairs")
    part = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    members = dense.select("root", "node", "v")
    first = pairs.join(members, F.col("a") == F.col("root")).select("a", "b", part("a_parts").alias("i"), every("b_parts").alias("j"), F.lit(True).alias("first"), "v")
    second = pairs.join(members, F.col("b") == F.col("root")).select("a", "b", every("a_parts").alias("i"), part("b_parts").alias("j"), F.lit(False).alias("first"), "v")

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["first"]], group[~group["first"]]
        found = len(left) and len(right) and (np.stack(left["v"].to_numpy()) @ np.stack(right["v"].to_numpy()).T >= search.cosine).any()
        return group[["a", "b"]].head(int(bool(found)))

    links = scratch.save(first.unionByName(second).groupBy("a", "b", "i", "j").applyInPandas(linked, "a long, b long"), f"{name}-links")
    if links.isEmpty():
        return placed
    roots = connected_components(links, scratch, f"{name}-roots").select(F.col("node").alias("former"), F.col("root").alias("joined"))
    moved = placed.join(roots, F.col("root") == F.col("former"), "left")
    return scratch.save(moved.select("node", "space", "v", "copies", F.coalesce("joined", "root").alias("root")), name)


def _block_pairs(rows: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """The rows once for every pair (i, j) of blocks of their group that holds their own block."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    rows = rows.join(sizes, group).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "members", "other")


def _sides(group: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The two blocks of a pair; the same one twice when it is paired with itself."""
    if group["i"].iloc[0] == group["j"].iloc[0]:
        return group, group
    first = group["own"].to_numpy() == group["i"].iloc[0]
    return group[first], group[~first]


def audit_recall(placed: DataFrame, search: NeighbourSearch) -> float:
    """Share of the true links of some vectors that lie inside one component.

    Compares at most `audited` vectors, chosen by hash, with every row.
    """
    asked = placed.orderBy(F.xxhash64("node"), "node").limit(search.audited).toPandas()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            true = found = 0
            for space, rows in batch.groupby("space"):
                queries = asked[asked["space"] == space]
                if len(queries):
                    linked = np.stack(rows["v"].to_numpy()) @ np.stack(queries["v"].to_numpy()).T >= search.cosine
                    linked &= rows["node"].to_numpy()[:, None] != queries["node"].to_numpy()
                    true += int(linked.sum())
                    found += int((linked & (rows["root"].to_numpy()[:, None] == queries["root"].to_numpy())).sum())
            yield pd.DataFrame({"true": [true], "found": [found]})

    total = placed.select("node", "space", "v", "root").mapInPandas(run, "true long, found long").agg(F.sum("true"), F.sum("found")).first()
    return total[1] / total[0] if total[0] else 1.0


def _count_links(placed: DataFrame, search: NeighbourSearch) -> DataFrame:
    """node and linked: copies of other nodes of its component over the threshold.

    A component is cut into blocks, and each pair of blocks is one group.
    """
    rows = _block_pairs(placed, "root", "node", search.block).select("root", "node", "v", "copies", "own", "i", "j")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        left, right = _sides(group)
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "linked": []})
        linked = np.stack(left["v"].to_numpy()) @ np.stack(right["v"].to_numpy()).T >= search.cosine
        linked &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
        sums = [pd.DataFrame({"node": left["node"], "linked": linked @ right["copies"].to_numpy()})]
        if left is not right:
            sums.append(pd.DataFrame({"node": right["node"], "linked": left["copies"].to_numpy() @ linked}))
        return pd.concat(sums)

    return rows.groupBy("root", "i", "j").applyInPandas(count, "node long, linked long").groupBy("node").agg(F.sum("linked").alias("linked"))
