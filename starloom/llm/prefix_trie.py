"""The trie of conversations that begin alike, measured over an Euler tour.

Conversations that share their first turns share the nodes of these turns, so
text kept once per node can be encoded once. A node's subtree is a stretch of
the tour, between the arcs that enter and leave the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scans import number_rows, rank_list, running
from starloom.llm.storage import Scratch


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, with the turns of each conversation numbered 0, 1, 2, ...

    Rows are ordered by turn, null first; equal turns by role, then text. All
    rows count, repeated ones too. Null roles and texts become empty.
    """
    scratch = Scratch(turns.sparkSession)
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = turns.select("conv_id", F.col("turn").alias("_turn"), blank("role"), blank("text"), F.monotonically_increasing_id().alias("_row"))
    numbered = number_rows(rows, ["conv_id", "_turn", "role", "text", "_row"], scratch, "turns")  # _row spreads repeated rows
    first = numbered.groupBy("conv_id").agg(F.min("at").alias("_first"))
    return numbered.join(first, "conv_id").select("conv_id", (F.col("at") - F.col("_first")).alias("turn"), "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, base: int = 20_000) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    turns: conv_id (long, not null), turn (0, 1, 2, ... in each conversation, as
    number_turns() gives), role, text. conversations: conv_id of further
    conversations, which may have no turns. base: see rank_list().

    A node is named by the smallest conversation that starts with it and its
    depth. Returns conv_id, depth, parent_conv_id (null for the root), n_convs
    (conversations that start with the node), n_children, n_leaves (childless
    nodes in its subtree, itself included), saved_tokens (bytes of text that its
    subtree saves by keeping each node once) and ends_sha256 (digest of the
    sorted, comma-joined ids of the conversations that end there). Null roles
    and texts are empty. Without any conversation there is no row.

    Nodes are told apart by 128 bits of their turns' SHA-256 digests, each taken
    with the turn's place, so a sequence's name is the exclusive or of its turns.
    """
    scratch = Scratch(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.concat_ws(":", F.col("turn").cast("string"), F.length(role).cast("string"), role), text), 256)
    half = lambda start: F.conv(F.substring("digest", start, 16), 16, -10).cast("long")
    hashed = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.octet_length(text).cast("long").alias("bytes"), digest.alias("digest"))
    hashed = scratch.save(hashed.select("conv_id", "turn", "bytes", half(1).alias("h1"), half(17).alias("h2")), "turns")
    longest = hashed.agg(F.max("turn")).first()[0] or 0
    prefixes = running(hashed, "turn", {"p1": ("h1", "xor"), "p2": ("h2", "xor")}, longest, group="conv_id")

    ids = hashed.where("turn = 0").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id")).distinct()
    zero, nothing = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = ids.select("conv_id", zero.alias("depth"), zero.alias("bytes"), zero.alias("p1"), zero.alias("p2"), nothing.alias("q1"), nothing.alias("q2"))
    parent = [F.col(f"p{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"q{i}") for i in (1, 2)]
    members = scratch.save(roots.unionByName(prefixes.select("conv_id", (F.col("turn") + 1).alias("depth"), "bytes", "p1", "p2", *parent)), "members")

    # nodes by parent: siblings have numbers in a row, and the root is 0
    named = members.groupBy("p1", "p2").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("bytes", "q1", "q2")]
    )
    nodes = number_rows(named, [F.asc_nulls_first("q1"), F.asc_nulls_first("q2"), "p1", "p2"], scratch, "nodes")
    families = nodes.where("at > 0").groupBy(F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n_children")
    )
    nodes = scratch.save(nodes.drop("q1", "q2").join(families, ["p1", "p2"], "left"), "families")
    n_nodes = nodes.count()

    # every node's subtree, as the difference of running totals where the tour enters and leaves it
    tour = rank_list(_tour(nodes), 0, scratch, "tour", base)
    leaf = F.col("n_children").isNull().cast("long")
    gains = nodes.select((2 * F.col("at")).alias("id"), leaf.alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    totals = running(tour.join(gains, "id", "left"), "rank", {"leaves": ("leaf", "sum"), "savings": ("saved", "sum")}, 2 * n_nodes)
    entering = F.col("id") % 2 == 0
    span = lambda total, own: (F.sum(F.when(entering, F.col(own) - F.col(total)).otherwise(F.col(total))))
    subtrees = totals.groupBy(F.shiftright("id", 1).alias("at")).agg(span("leaves", "leaf").alias("n_leaves"), span("savings", "saved").alias("saved_tokens"))

    # a parent's name stands at its first child and holds until the next parent's
    heads = nodes.where("first is not null").select(F.col("first").alias("at"), F.struct(F.col("first").alias("since"), F.col("conv_id").alias("name")).alias("head"))
    parents = running(nodes.select("at").join(heads, "at", "left"), "at", {"parent": ("head", "max")}, n_nodes)

    joined = nodes.join(subtrees, "at").join(parents.select("at", "parent"), "at").join(_ends(members), ["p1", "p2"], "left")
    return joined.select(
        "conv_id", "depth", F.col("parent.name").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a linked list: arc 2n enters node n and arc 2n + 1 leaves it."""
    lasts = nodes.where("last is not null").select(F.col("last").alias("at"), F.col("at").alias("up"))
    enter, leave = 2 * F.col("at"), 2 * F.col("at") + 1
    onward = F.when(F.col("up").isNotNull(), 2 * F.col("up") + 1).when(F.col("at") > 0, enter + 2)  # up from a last child, else to the next sibling
    down = F.struct(enter.alias("id"), F.coalesce(2 * F.col("first"), leave).alias("next"))
    return nodes.select("at", "first").join(lasts, "at", "left").select(F.inline(F.array(down, F.struct(leave.alias("id"), onward.alias("next")))))


def _ends(members: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node: p1, p2, ends_sha256.

    Ids are joined in runs of up to 4,096 on many tasks. The runs of a node then
    pass through its hash one by one, so no list of ids is ever held whole.
    """
    ends = members.groupBy("conv_id").agg(F.max(F.struct("depth", "p1", "p2")).alias("end")).select("conv_id", "end.p1", "end.p2")
    run = F.shiftright("conv_id", 12).alias("run")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    runs = ends.groupBy("p1", "p2", run).agg(joined.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for p1, p2, ids in zip(*(batch.column(c).to_pylist() for c in ("p1", "p2", "ids"))):
                if (p1, p2) == node:
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (p1, p2), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    ordered = runs.repartition("p1", "p2").sortWithinPartitions("p1", "p2", "run")
    return ordered.mapInArrow(digest, "p1 long, p2 long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    p1, p2, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(p1, pa.int64()), pa.array(p2, pa.int64()), pa.array(text, pa.string())], names=["p1", "p2", "ends_sha256"])
