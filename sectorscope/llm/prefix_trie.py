"""Conversations that begin alike, as a trie of shared turns with totals for every branch.

A node is named by its smallest member ``conv_id`` and its ``depth`` in turns.  A
total over a branch is rolled up by centroid decomposition: a component of the
trie is split at the node whose branch still holds half of it, each part is summed
up, and the sum goes to the centroid and to all nodes between it and the top.  A
deep or hot branch therefore halves with every split, whatever its shape.
Components are split by joins until one task can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.ordered import placed, running_xor
from sectorscope.llm.tables import stored

COMPONENT = 10_000  # nodes of one component that a task takes at once
NODE = ["conv_id", "depth"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and a 128-bit fingerprint (``x``, ``y``) of each conversation's first ``depth`` turns.

    A turn's hash depends on its place, role and text, and a prefix is the XOR of
    its turns' hashes.  ``x_above`` and ``y_above`` name the prefix without its last
    turn, which has ``length`` code points.  Depth 0 is the empty beginning.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.char_length(text).cast("long").alias("length"),
    )
    hashed = placed(short, "conv_id", [F.asc_nulls_first("turn"), "a", "b"], "ordered-turns").select(
        "conv_id", "place", "length", F.xxhash64("place", "a", "b").alias("own_x"), F.xxhash64("b", "place", "a").alias("own_y")
    )
    summed = running_xor(hashed.select("*", F.col("own_x").alias("x"), F.col("own_y").alias("y")), "conv_id", ["x", "y"])
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    beginnings = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
    return stored(
        beginnings.select("conv_id", zero.alias("depth"), zero.alias("x"), zero.alias("y"), none.alias("x_above"), none.alias("y_above"), zero.alias("length"))
        .union(
            summed.select(
                "conv_id", F.col("place") + 1, "x", "y", F.col("x").bitwiseXOR(F.col("own_x")), F.col("y").bitwiseXOR(F.col("own_y")), "length"
            )
        ),
        "prefixes",
    )


def sum_branches(above: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each node's branch, by centroid decomposition.

    ``above`` holds each node's parent, which comes before it, or -1.
    """
    sums = np.zeros_like(values)
    whole: dict[int, list[int]] = {}
    top = []
    for node, parent in enumerate(above):
        top.append(top[parent] if parent >= 0 else node)
        whole.setdefault(top[node], []).append(node)
    components = list(whole.values())
    while components:
        nodes = components.pop()
        if len(nodes) == 1:
            sums[nodes[0]] += values[nodes[0]]
            continue
        size = dict.fromkeys(nodes, 1)
        for node in reversed(nodes[1:]):
            size[above[node]] += size[node]
        centroid = next(node for node in reversed(nodes) if 2 * size[node] >= len(nodes))
        parts: dict[int, list[int]] = {}
        part_of = {centroid: centroid}
        rest = []
        for node in nodes:
            if node == centroid:
                continue
            part = part_of.get(above[node])
            if part is None:
                rest.append(node)
            else:
                part_of[node] = node if part == centroid else part
                parts.setdefault(part_of[node], []).append(node)
        total = values[list(part_of)].sum(axis=0)
        node = centroid
        while node in size:  # up to the component's top
            sums[node] += total
            node = above[node]
        components += [*parts.values(), *([rest] if rest else [])]
    return sums


def _components(nodes: DataFrame, path: DataFrame, limit: int) -> DataFrame:
    """``nodes`` with ``top``, the first node of their component, after splitting those of over ``limit`` nodes.

    ``path`` names the node of every conversation at every depth, ``size`` counts
    the nodes of a node's branch within its component.
    """
    root = nodes.where("depth = 0").agg(F.min("conv_id")).first()[0]
    top = F.struct(F.lit(root).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    left, finished = nodes.withColumn("top", top), []
    while True:
        left = stored(left, "trie-components")
        totals = left.groupBy("top").agg(F.count("*").alias("total"))
        finished.append(left.join(totals.where(F.col("total") <= limit), "top", "left_semi"))
        large = stored(totals.where(F.col("total") > limit), "large-components")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        heavy = left.join(large, "top").where(2 * F.col("size") >= F.col("total"))
        centroids = stored(heavy.groupBy("top").agg(F.max(F.struct("depth", "conv_id", "size")).alias("c")), "centroids")
        # Nodes over a centroid lose its branch.
        over = centroids.select("top", "c", F.col("c.conv_id").alias("conv_id")).join(path, "conv_id").where(
            (F.col("depth") < F.col("c.depth")) & (F.col("depth") >= F.col("top.depth"))
        ).select(F.col("node").alias("conv_id"), "depth", F.col("c.size").alias("less"))
        # The branch that a node belongs to shows in its own conversation's path.
        at = path.select("conv_id", F.col("depth").alias("cut"), F.col("node").alias("node_at"))
        under = path.select("conv_id", (F.col("depth") - 1).alias("cut"), F.col("node").alias("node_under"))
        cut = (
            left.join(centroids, "top").join(over, NODE, "left").withColumn("cut", F.col("c.depth"))
            .join(at, ["conv_id", "cut"], "left").join(under, ["conv_id", "cut"], "left")
        )
        is_centroid = (F.col("depth") == F.col("cut")) & (F.col("conv_id") == F.col("c.conv_id"))
        below = (F.col("depth") > F.col("cut")) & (F.col("node_at") == F.col("c.conv_id"))
        left = cut.select(
            *[c for c in nodes.columns if c != "size"],
            F.when(is_centroid, 1).otherwise(F.col("size") - F.coalesce("less", F.lit(0))).alias("size"),
            F.when(is_centroid, F.struct(*NODE))
            .when(below, F.struct(F.col("node_under").alias("conv_id"), (F.col("cut") + 1).alias("depth")))
            .otherwise(F.col("top")).alias("top"),
        )


def _sum_forest(group: pa.Table) -> pa.Table:
    """Branch sums inside the components of one group, and each component's own total at its top."""
    group = group.sort_by("depth")
    ids, depths, parents = (group[c].to_pylist() for c in ("conv_id", "depth", "parent_conv_id"))
    tops = group["top"].to_pylist()
    number = {node: k for k, node in enumerate(zip(ids, depths, strict=True))}
    is_top = [top == {"conv_id": c, "depth": d} for top, c, d in zip(tops, ids, depths, strict=True)]
    above = [-1 if top else number[p, d - 1] for top, p, d in zip(is_top, parents, depths, strict=True)]
    values = np.column_stack([group["leaf"].to_numpy(), group["saved"].to_numpy()])
    sums = sum_branches(above, values)
    return pa.table({"conv_id": ids, "depth": depths, "is_top": is_top, "leaves": sums[:, 0], "tokens": sums[:, 1]})


def branch_totals(nodes: DataFrame, path: DataFrame, limit: int = COMPONENT) -> DataFrame:
    """``leaves`` and ``tokens``: ``leaf`` and ``saved`` summed over the branch of every node.

    ``nodes`` is a table that is stored.
    """
    # A conversation names a run of nodes down to its end; their number counts for all nodes on its path.
    named = nodes.groupBy("conv_id").agg(F.min("depth").alias("from"), F.max("depth").alias("to"))
    counted = path.join(named, "conv_id").groupBy(F.col("node").alias("conv_id"), "depth").agg(
        F.sum(F.col("to") - F.greatest("from", "depth") + 1).alias("size")
    )
    components = stored(_components(nodes.join(counted, NODE), path, limit), "trie-components")
    tasks = components.count() // limit + 1
    inside = stored(
        components.select(*NODE, "parent_conv_id", "top", "leaf", "saved")
        .groupBy(F.pmod(F.xxhash64("top"), F.lit(tasks)).alias("task"))
        .applyInArrow(_sum_forest, "conv_id long, depth long, is_top boolean, leaves long, tokens long"),
        "component-sums",
    )
    tops = inside.where("is_top AND depth > 0").select("conv_id", F.col("depth").alias("top_depth"), "leaves", "tokens")
    from_below = tops.join(path, "conv_id").where(F.col("depth") < F.col("top_depth")).groupBy(
        F.col("node").alias("conv_id"), "depth"
    ).agg(F.sum("leaves").alias("more_leaves"), F.sum("tokens").alias("more_tokens"))
    return inside.join(from_below, NODE, "left").select(
        *NODE,
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("tokens") + F.coalesce("more_tokens", F.lit(0))).alias("tokens"),
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = COMPONENT) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' beginnings, and the node where each conversation ends.

    Turns count in the order of ``turn``, nulls first, equal ones in a fixed order.
    ``conversations`` may name further ``conv_id`` values without any turn.  The
    first table has one row per node: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (of its branch) and ``saved_tokens``: the code points that members
    need not repeat, summed over its branch.  The second has ``conv_id``,
    ``end_conv_id`` and ``end_depth``.

    A null role or text counts as empty, repeated rows are turns of their own, rows
    without ``conv_id`` are left out, and without any conversation there is no node.
    """
    conversations = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    prefixes = conversation_prefixes(turns, conversations)
    shared = stored(
        prefixes.groupBy("depth", "x", "y").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("length").alias("length"),
            F.min("x_above").alias("x_above"), F.min("y_above").alias("y_above"),
        ),
        "shared-prefixes",
    )
    names = shared.select("depth", "x", "y", F.col("conv_id").alias("node"))
    path = stored(prefixes.select("conv_id", "depth", "x", "y").join(names, ["depth", "x", "y"]).select("conv_id", "depth", "node"), "trie-path")
    parents = names.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("x_above"), F.col("y").alias("y_above"), F.col("node").alias("parent_conv_id"))
    linked = stored(shared.join(parents, ["depth", "x_above", "y_above"], "left"), "trie-links")
    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = stored(
        linked.join(children, NODE, "left").select(
            *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("length")).alias("saved"),
        ),
        "trie-nodes",
    )
    totals = branch_totals(nodes, path, limit).select(*NODE, F.col("leaves").alias("n_leaves"), F.col("tokens").alias("saved_tokens"))
    ends = path.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end"))
    return (
        nodes.join(totals, NODE).select(*NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        ends.select("conv_id", F.col("end.node").alias("end_conv_id"), F.col("end.depth").alias("end_depth")),
    )
