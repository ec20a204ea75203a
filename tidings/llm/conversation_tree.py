"""The prefix tree of conversations: what they share from their first turn on, and what that saves.

Each different sequence of first turns is a node, whatever the number of conversations that
start with it. A node is known by a 128-bit digest of its turns, which grows turn by turn, so
nodes are rows and their counts are aggregates. Texts are read once and never shuffled.

Sums over subtrees are rolled up in pieces. A piece is a run of rows of some conversations, of
bounded size, whichever part of the tree they are in: every node's own value is counted in one
piece, at the conversation with the smallest id, and sums of different pieces add up. Within a
piece :func:`subtree_sums` splits the tree at its centroids, so that a chain of thousands of
turns takes no more steps than a bush.

A conversation may be of any length. Its turns are numbered in parts that come from a range
partitioning, and what earlier or later parts add is carried over, so it never has to fit one task.

Defined cases: null roles and texts are empty; turns without a number come first, and turns that
share one are in order of a digest of their content; repeated turns count as turns; turns without
a conversation belong to no tree; a conversation without turns is a member of the root alone; an
empty table gives no nodes; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidings.llm.tables import stored

ROWS_A_PIECE = 20_000
_NODE = "struct<a:bigint,b:bigint>"


def subtree_sums(parents: list[int], values: list[list[int]]) -> list[list[int]]:
    """For each list of values, its sums over the subtree of every node, by centroid decomposition.

    ``parents`` holds the place of each node's parent, which comes before it, or -1 for a top.
    A component is split below the node whose subtree holds just half of it or more. That
    subtree's total is added to the nodes on the way up to the component's top, and the parts go on.
    """
    sums = [list(own) for own in values]
    pieces = _components(range(len(parents)), parents, -1)
    while pieces:
        nodes = pieces.pop()
        if len(nodes) == 1:
            continue
        size = dict.fromkeys(nodes, 1)
        for node in reversed(nodes):
            if 2 * size[node] >= len(nodes):
                break
            size[parents[node]] += size[node]
        below, rest = {node}, []
        for other in nodes:
            if parents[other] in below:
                below.add(other)
            elif other != node:
                rest.append(other)
        for own, total in zip(values, sums):
            whole = sum(own[other] for other in below)
            total[node] += whole - own[node]
            above = parents[node]
            while above in size:
                total[above] += whole
                above = parents[above]
        below.remove(node)
        pieces += _components(sorted(below), parents, node)
        if rest:
            pieces.append(rest)
    return sums


def _components(nodes, parents: list[int], above: int) -> list[list[int]]:
    """Group nodes by the child of ``above`` that they are under."""
    top, groups = {}, defaultdict(list)
    for node in nodes:
        top[node] = node if parents[node] == above else top[parents[node]]
        groups[top[node]].append(node)
    return list(groups.values())


def _steps(turns: DataFrame, conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each conversation's start (depth 0) and each of its turns, numbered, with their part."""
    clean = lambda c: F.coalesce(F.col(c), F.lit(""))
    digest = F.md5(F.concat(F.char_length(clean(role)).cast("string"), F.lit(":"), clean(role), clean(text)).cast("binary"))
    said = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv"), F.lit(1).alias("said"), F.col(turn).alias("turn"), digest.alias("digest"),
        F.char_length(clean(text)).cast("long").alias("chars"))
    starts = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).alias("conv")).distinct().select(
        "conv", F.lit(0).alias("said"), F.lit(None).cast(said.schema["turn"].dataType).alias("turn"), F.lit("").alias("digest"),
        F.lit(0).cast("long").alias("chars"))
    order = [F.col("said"), F.col("turn").asc_nulls_first(), F.col("digest")]
    rows = stored(starts.unionByName(said).repartitionByRange("conv", *order).withColumn("part", F.spark_partition_id()), "turns")
    before = _carried(rows.groupBy("conv", "part").agg(F.count("*").alias("before")), ["before"], F.sum, F.col("part"))
    place = F.row_number().over(W.partitionBy("conv", "part").orderBy(*order)) - 1 + F.coalesce("before", F.lit(0))
    return stored(rows.join(F.broadcast(before), ["conv", "part"], "left").withColumn("depth", place)
                  .select("conv", "part", "depth", "chars",
                          *[F.when(F.col("depth") > 0, h).otherwise(F.lit(0)).cast("long").alias(n) for n, h in
                            (("a", F.xxhash64("depth", "digest")), ("b", F.xxhash64("digest", "depth")))]), "numbered")


def _carried(parts: DataFrame, columns: list[str], total, order) -> DataFrame:
    """What the parts of a conversation that come before in ``order`` add up to.

    Only parts that have others before them are returned. Parts are ranges of the same order,
    so there is at most one such row for each partition.
    """
    earlier = W.partitionBy("conv").orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    return parts.withColumns({c: total(c).over(earlier) for c in columns}).where(F.col(columns[0]).isNotNull())


def _paths(steps: DataFrame) -> DataFrame:
    """Add the node of each step and its parent: digests over all steps up to it, and up to the one before."""
    before = _carried(steps.groupBy("conv", "part").agg(F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0")),
                      ["a0", "b0"], F.bit_xor, F.col("part"))
    until = W.partitionBy("conv", "part").orderBy("depth").rowsBetween(W.unboundedPreceding, 0)
    whole = {n: F.bit_xor(n).over(until).bitwiseXOR(F.coalesce(f"{n}0", F.lit(0))) for n in "ab"}
    rows = steps.join(F.broadcast(before), ["conv", "part"], "left").withColumns({"node_a": whole["a"], "node_b": whole["b"]})
    parent = F.struct(F.col("node_a").bitwiseXOR(F.col("a")).alias("a"), F.col("node_b").bitwiseXOR(F.col("b")).alias("b"))
    return rows.select("conv", "part", "depth", "chars", F.struct(F.col("node_a").alias("a"), F.col("node_b").alias("b")).alias("node"),
                       F.when(F.col("depth") > 0, parent).alias("parent"))


def _piece_sums(batches):
    """Subtree sums of pieces of the rows, which come by conversation, the deepest first."""
    rows, conv, carry = [], None, (0, 0)
    for batch in batches:
        for own in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(own)
            if len(rows) == ROWS_A_PIECE:
                # What the last conversation has below this cut goes to its next row.
                last = rows[-1][0]
                below = [r for r in rows if r[0] == last]
                more = carry if last == conv else (0, 0)
                yield _summed(rows, conv, carry)
                conv, carry = last, (sum(r[6] for r in below) + more[0], sum(r[7] for r in below) + more[1])
                rows = []
    if rows:
        yield _summed(rows, conv, carry)


def _summed(rows: list[tuple], conv, carry: tuple[int, int]) -> pa.RecordBatch:
    """Sums for the different nodes of a piece; ``carry`` is what ``conv`` has below its first row.

    A conversation whose start is in another piece stays a chain of its own: what it adds to
    the nodes above is carried there, and mustn't get there through others that share its nodes.
    """
    if rows[0][0] == conv:
        rows[0] = (*rows[0][:6], rows[0][6] + carry[0], rows[0][7] + carry[1])
    rows.sort(key=lambda r: r[1])
    whole = {r[0] for r in rows if r[1] == 0}
    place, above, leaves, saved = {}, [], [], []
    for own, _, a, b, up_a, up_b, leaf, save in rows:
        chain = None if own in whole else own
        at = place.setdefault((a, b, chain), len(place))
        if at == len(above):
            above.append(-1)
            leaves.append(0)
            saved.append(0)
        above[at] = place.get((up_a, up_b, chain), -1)
        leaves[at] += leaf
        saved[at] += save
    leaves, saved = subtree_sums(above, [leaves, saved])
    a, b, _ = zip(*place)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, leaves, saved)], ["a", "b", "n_leaves", "saved"])


def _rolled_up(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Childless nodes and saved characters in each node's subtree."""
    own = nodes.select(F.col("conv_id").alias("conv"), "depth", (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("save"))
    rows = paths.join(own, ["conv", "depth"], "left").select(
        "conv", "part", "depth", "node", "parent", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("save", F.lit(0)).alias("save"))
    ends = rows.groupBy("conv", "part").agg(
        F.max("depth").alias("depth"), F.max_by("node", "depth").alias("node"), F.max_by("parent", "depth").alias("parent"),
        F.sum("leaf").alias("leaf"), F.sum("save").alias("save"))
    rows = rows.unionByName(_carried(ends, ["leaf", "save"], F.sum, F.col("part").desc()))
    sums = (rows.repartition("part").sortWithinPartitions("conv", F.col("depth").desc())
            .select("conv", "depth", "node.a", "node.b", F.col("parent.a").alias("up_a"), F.col("parent.b").alias("up_b"), "leaf", "save")
            .mapInArrow(_piece_sums, "a bigint, b bigint, n_leaves bigint, saved bigint"))
    return (sums.groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
            .select(F.struct("a", "b").alias("node"), "n_leaves", "saved"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, *, conv_id: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return the nodes of the tree, and for each conversation the node where it ends.

    Nodes have: node, parent (null at the root), conv_id (the smallest member), depth,
    parent_conv_id, n_convs (members), n_children, and over their subtrees n_leaves and saved,
    the characters of turns that needn't be stored or read again. Ends are rows of
    (conv_id, node). ``conversations`` names all conversations, when some may have no turns.
    """
    steps = _steps(turns, turns if conversations is None else conversations, conv_id, turn, role, text)
    paths = stored(_paths(steps), "paths")
    nodes = paths.groupBy("node").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
                                      F.first("chars").alias("chars"), F.first("parent").alias("parent"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(_rolled_up(paths, nodes), "node").join(parents, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
    ends = paths.groupBy("conv").agg(F.max_by("node", "depth").alias("node")).withColumnRenamed("conv", "conv_id")
    return tree, ends


def _listed(batches):
    """A digest of the ids of each node, from rows in order of both; ids pass through one by one."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == node:
                digest.update(f",{conv}".encode())
                continue
            if digest:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(str(conv).encode())
        yield _digests(done)
    if digest:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], ["a", "b", "digest"])


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversations' tree, with a digest of the ids of those that end at each.

    A digest over a list can't be put together from digests of its parts, so the ids of one
    node pass through one task, in order and without being held.
    """
    tree, ends = conversation_tree(turns, conversations)
    listed = (ends.repartition("node").sortWithinPartitions("node", "conv_id").select("node.a", "node.b", "conv_id")
              .mapInArrow(_listed, "a bigint, b bigint, digest string").select(F.struct("a", "b").alias("node"), "digest"))
    return tree.join(listed, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
