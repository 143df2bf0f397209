"""A Merkle manifest of a table: one root digest stands for all rows, and every row has the
proof that leads from it to the root, so that any copy of a row can be checked on its own.

Rows form a binary tree per group, and the groups' roots form the tree above them. The rows
of a tree lie in pages of 2**PAGE leaves. A page is hashed in one task, which knows all nodes
inside it. The nodes outside are the same for all its rows, so their coordinates are worked
out and fetched once a page (as in Octopus, a multiproof for Merkle trees), and each row's
own proof is put together from both. No tree, level or group passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.storage import stored

#: Levels of a page.
PAGE = 12
_ROW_BITS = 33
_NODE = "tree string, level long, place long, digest string, size long"


def row_digest(values: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as a hyphen."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _levels(digests: list[str], count: int) -> list[list[str]]:
    """The given nodes and those of `count` levels above them; the last of an odd level is hashed alone."""
    levels = [digests]
    for _ in range(count):
        below = levels[-1]
        levels.append([_parent(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _height(size: int) -> int:
    return (size - 1).bit_length()


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """With each row's place in its tree, from 0, and the tree's size. Ranges of rows are sorted
    apart from each other; only their lengths are added up."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.withColumn("_id", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    runs = rows.groupBy("tree", "_range").agg(F.min("_id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = runs.select("tree", "_range", (F.sum("n").over(tree.orderBy("_range")) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("size"))
    return rows.join(starts, ["tree", "_range"]).withColumn("place", F.col("_id") + F.col("shift")).drop(
        "_id", "_range", "shift")


def _climb(nodes: DataFrame, inside: bool) -> DataFrame:
    """The nodes above level 0 of every tree, from pages of 2**PAGE nodes: of the first pages
    only the top, unless `inside` asks for all their nodes."""

    def grow(every: bool):
        def page(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("place")
            tree, level, size, place = (rows[c][0].as_py() for c in ("tree", "level", "size", "place"))
            levels = _levels(rows["digest"].to_pylist(), min(PAGE, _height(size)))
            out = [(tree, level + up, (place >> up) + i, digest, -(-size >> up))
                   for up in range(0 if every else len(levels) - 1, len(levels)) for i, digest in enumerate(levels[up])]
            return pa.table(dict(zip(("tree", "level", "place", "digest", "size"), map(list, zip(*out)))))
        return page

    largest = nodes.agg(F.max("size")).first()[0] or 0
    out, level = None, 0
    while level == 0 or largest > 1 << level:
        paged = nodes.withColumn("page", F.shiftright("place", PAGE)).groupBy("tree", "page")
        layer = stored(paged.applyInArrow(grow(inside or level > 0), _NODE), "nodes")
        level += PAGE
        nodes = layer.where((F.col("level") == level) & (F.col("size") > 1))
        # The nodes that the next layer starts from are in it again.
        layer = layer.where((F.col("level") < level) | (F.col("size") == 1)) if largest > 1 << level else layer
        out = layer if out is None else out.union(layer)
    return out


def _path(place: Column, size: Column, tree: Column, lowest: int, order: int) -> Column:
    """The siblings on the way from a node of level `lowest` to the top: where they are, and
    whether they stand on the left."""
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    levels = F.when(height > lowest, F.sequence(F.lit(lowest), height - 1)).otherwise(F.array().cast("array<int>"))

    def sibling(level: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(2.0), level - lowest)).cast("long")
        return F.struct((level + order).alias("step"), (own % 2 == 1).alias("left"), tree.alias("node_tree"),
                        level.alias("level"), own.bitwiseXOR(F.lit(1).cast("long")).alias("place"))

    return F.transform(levels, sibling)


def manifest(rows: DataFrame, values: Sequence[str], key: str = "doc_id", by: str = "lang",
             received: Column | None = None) -> DataFrame:
    """The proof of every row of `rows`: its key, leaf (the digest of `values`), subroot (of the
    rows with the same `by`), root, proof (the sibling digests from the leaf to the root) and
    folded, the root that follows from the proof and the digest `received` (the leaf if not given).

    Rows of a tree are ordered by key; rows with one key, repeated ones included, by their
    digests. Trees are ordered by the text of `by`. Null is the least value of both, and a value
    like others. A table without rows has no manifest. Other columns are ignored."""
    leaf = row_digest(values)
    kind = rows.schema[key].dataType.simpleString()
    group = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(
        group.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"),
        (leaf if received is None else received).alias("received")), ["key", "digest", "received"])
    leaves = leaves.withColumn("page", F.shiftright("place", PAGE))

    nodes = stored(_climb(leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "size"), inside=False), "tree")
    tops = nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = _numbered(tops, ["name"])
    above = stored(_climb(tops.select("tree", F.lit(0).alias("level"), "place", "digest", "size"), inside=True), "forest")
    root = above.where("size = 1").select(F.col("digest").alias("root"))

    places = leaves.groupBy("tree", "page").agg(F.first("size").alias("size")).join(
        tops.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("place").alias("top"),
                    F.col("size").alias("trees")), "tree").crossJoin(F.broadcast(root))
    steps = F.concat(_path(F.col("page"), F.col("size"), F.concat(F.lit("/"), "tree"), PAGE, 0),
                     _path(F.col("top"), F.col("trees"), F.lit(""), 0, 64))
    known = nodes.withColumn("tree", F.concat(F.lit("/"), "tree")).union(above).select(
        F.col("tree").alias("node_tree"), "level", "place", "digest")
    fetched = places.select(F.col("tree").alias("of"), F.col("page").alias("at"), "subroot", "root",
                            F.explode_outer(steps).alias("node")).select("of", "at", "subroot", "root", "node.*")
    fetched = fetched.join(known, ["node_tree", "level", "place"], "left").groupBy("of", "at", "subroot", "root").agg(
        F.array_sort(F.collect_list(F.when(F.col("step").isNotNull(), F.struct("step", "left", "digest")))).alias("steps"))

    def prove(page: pa.Table, outside: pa.Table) -> pa.Table:
        page = page.sort_by("place")
        subroot, top, steps = (outside[c][0].as_py() for c in ("subroot", "root", "steps"))
        steps = [(s["left"], s["digest"]) for s in steps]
        levels = _levels(page["digest"].to_pylist(), min(PAGE, _height(page["size"][0].as_py())))[:-1]
        proofs, folded = [], []
        for i, node in enumerate(page["received"].to_pylist()):
            path = []
            for level in levels:
                path.append((i % 2 == 1, level[i ^ 1] if i ^ 1 < len(level) else None))
                i >>= 1
            path += steps
            for left, sibling in path:
                node = _parent(node) if sibling is None else _parent(sibling, node) if left else _parent(node, sibling)
            proofs.append([sibling for _, sibling in path if sibling is not None])
            folded.append(node)
        n = len(proofs)
        return pa.table([page["key"], page["digest"], pa.array([subroot] * n), pa.array([top] * n),
                         pa.array(proofs, pa.list_(pa.string())), pa.array(folded)], names)

    names = [key, "leaf", "subroot", "root", "proof", "folded"]
    return leaves.groupBy("tree", "page").cogroup(fetched.groupBy("of", "at")).applyInArrow(
        prove, f"`{key}` {kind}, leaf string, subroot string, root string, proof array<string>, folded string")
