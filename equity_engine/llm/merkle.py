"""A Merkle tree over a table's rows: one root for the whole table, one for each group, a proof for each row.

Three nodes in a row have one parent. Nodes are dealt into aligned blocks, so that a
block's levels can be built without its neighbours. A block keeps each level as one
string of hexadecimal digests: a parent hashes a substring of three digests, and a
node's siblings are the substrings beside it. Block roots form the next, much shorter
table of nodes, until each tree has one block. No task holds more than a block,
however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_engine.llm.frames import stored

#: Children of a node; levels inside a block; characters of a digest.
RUN, LEVELS, DIGEST = 3, 6, 64
BLOCK = RUN**LEVELS


def digest_of(*columns: Column | str) -> Column:
    """SHA-256 of the values, each as `-` if null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _piece(level: Column, start: Column, nodes: Column) -> Column:
    """`nodes` digests of a level, from number `start` on; levels are binary, where a place is found at once."""
    return F.substring(level, (start * DIGEST + 1).cast("int"), (nodes * DIGEST).cast("int"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (RUN * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_piece(level, i * RUN, F.lit(RUN)), 256)), "").cast("binary")


def _levels(nodes: Column, width: Column) -> Column:
    """All levels of a block, lowest first. A tree of `width` nodes that fit one block ends at its root."""
    steps = F.filter(F.array(*[F.lit(RUN**i) for i in range(LEVELS)]), lambda size: size < width)
    return F.aggregate(steps, F.array(nodes), lambda built, _: F.concat(built, F.array(_parents(F.element_at(built, -1)))))


def _siblings(levels: Column, place: Column) -> Column:
    """The digests left and right of a node and of each of its ancestors in the block."""

    def beside(level: Column, height: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(RUN), height)).cast("int")
        first = own - own % RUN
        left, right = _piece(level, first, own - first), _piece(level, own + 1, first + RUN - 1 - own)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.slice(F.transform(levels, beside), F.lit(1), F.size(levels) - 1)


def _blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """tree, width, block, members, levels: the nodes (tree, width, place, node) of each block, in order."""
    member = F.array_sort(F.collect_list(F.struct("place", "node", *more)))
    blocks = nodes.groupBy("tree", "width", F.floor(F.col("place") / BLOCK).alias("block")).agg(member.alias("members"))
    return blocks.withColumn("levels", _levels(F.array_join("members.node", "").cast("binary"), F.col("width")))


def _above(blocks: DataFrame) -> DataFrame:
    """of_tree, of_block, path, root: the siblings on the way from each block's root to its tree's root."""
    place, node = F.col("block").alias("place"), F.element_at("levels", -1).cast("string").alias("node")
    tops = blocks.select("tree", F.ceil(F.col("width") / BLOCK).alias("width"), place, node)
    if (blocks.agg(F.max("width")).first()[0] or 0) <= BLOCK:
        tops = tops.withColumns({"path": F.array().cast("array<struct<left:string,right:string>>"), "root": F.col("node")})
    else:
        upper = stored(_blocks(tops), "merkle-blocks")
        tops = _paths(upper, _above(upper))
    return tops.select(F.col("tree").alias("of_tree"), F.col("place").alias("of_block"), "path", "root")


def _paths(blocks: DataFrame, above: DataFrame, *more: str) -> DataFrame:
    """The members of every block with the siblings on their way to the top, and what else `above` has."""

    def member(m: Column) -> Column:
        path = F.concat(_siblings(F.col("levels"), (m["place"] % BLOCK).cast("int")), F.col("path"))
        return F.struct(*[m[c].alias(c) for c in ("place", "node", *more)], path.alias("path"))

    rows = blocks.join(above, (F.col("tree") == F.col("of_tree")) & (F.col("block") == F.col("of_block")))
    rest = [c for c in above.columns if c not in ("of_tree", "of_block", "path")]
    return rows.select("tree", *rest, F.inline(F.transform("members", member)))


def _in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with width, the number of nodes of their tree, and place, from 0 in `order`, which begins with the tree's.

    Rows are sorted over all tasks and numbered where they lie, so a large tree spreads over many.
    """
    lie = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    lie = stored(lie.withColumn("part", F.shiftright("at", 33)), "merkle-order")
    whole = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(whole.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = lie.groupBy(F.col("tree").alias("of"), F.col("part").alias("in_part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    parts = parts.select("of", "in_part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("width"))
    placed = lie.join(parts, (F.col("tree") == F.col("of")) & (F.col("part") == F.col("in_part")))
    return placed.select(*nodes.columns, "width", (F.col("at") + F.col("shift")).alias("place"))


def manifest(rows: DataFrame, leaf: Column, key: str, group: str, received: Column | None = None) -> DataFrame:
    """key, leaf, subroot, root, proof, folded_root, verified: one row for each of `rows`.

    `leaf` is a row's digest, as `digest_of` gives it. Leaves stand in order of `key` within
    each `group`. The groups' roots, in order of `group` with null first, form the tree above.
    A level's last run may have one or two nodes and still gets a parent; a tree of one node is its
    own root. `proof` holds the siblings' digests from the leaf's to the root's, each level's from left to right.

    `received` is the digest of the row as it arrived (default, and where null: the leaf). It is
    folded with the proof, and `verified` says whether that gives the root. Null keys come
    first; rows of equal key stand in order of their leaves. No rows give no rows.
    """
    received = F.lit(None).cast("string") if received is None else received
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), tree.alias("tree"), leaf.alias("node"), received.alias("received"))
    leaves = _in_order(stored(leaves, "merkle-leaves"), "group", "key", "node")
    blocks = stored(_blocks(leaves, "group", "key", "received"), "merkle-blocks")
    above = stored(_above(blocks), "merkle-paths")

    groups = blocks.filter("block = 0").select(F.col("tree").alias("name"), F.col("members")[0]["group"].alias("group"))
    tops = above.filter("of_block = 0").join(groups, F.col("of_tree") == F.col("name")).select(F.lit("").alias("tree"), "group", "name", F.col("root").alias("node"))
    tops = stored(_blocks(_in_order(tops, "group"), "name"), "merkle-blocks")
    top = _paths(tops, _above(tops), "name").select("name", "root", F.col("path").alias("top_path"))
    above = above.withColumnRenamed("root", "subroot").join(top, F.col("of_tree") == F.col("name"))
    above = above.select("of_tree", "of_block", "subroot", "root", F.concat("path", "top_path").alias("path"))

    proof = F.array_join(F.flatten(F.transform("path", lambda step: F.array(step["left"], step["right"]))), "")
    fold = F.aggregate("path", F.coalesce("received", "node"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    found = _paths(blocks, above, "key", "received").select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", proof.alias("proof"), fold.alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
