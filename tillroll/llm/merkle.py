"""Merkle manifests: one digest vouches for a whole table, and a short proof for each of its rows.

Rows are the leaves of one tree per language (or any other column), and the roots of these trees are the
leaves of one more, whose root stands for the table. Each row gets its proof: the digests beside its path,
with which anyone who holds the row can compute the root again.

A tree is cut into blocks of consecutive leaves, and each block hashes itself up to one node. From there
the blocks meet in a butterfly: in each round, as many blocks as a node has children, one from
each child, swap what they have reached, and all of them hash the parent. After the last round every
block holds the root and its own upper proof, so nothing has to be sent down again. Blocks are small and of
one size, however many rows a language has.

Null and empty texts differ in their digests. Rows with equal ids are all leaves, in the order of their
digests; rows without an id come first. A table without rows has no root and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ordered import row_number
from tillroll.session import saved

STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
STEP_SQL = "struct<left: string, right: string>"
#: Leaves of a block: the fanout to this power.
BLOCK_LEVELS = 12


def leaf(columns: list[str], instead: dict[str, str] | None = None) -> Column:
    """The digest of a row: the length and the value of each column, ``-`` for null.

    ``instead`` names columns to read in place of others.
    """
    values = [F.col((instead or {}).get(name, name)).cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def climb(digests: list[str], fanout: int, levels: int | None = None) -> list[list[str]]:
    """All levels of a tree from its leaves up: ``levels`` above them, or as many as lead to a single node."""
    found = [digests]
    while len(found) <= levels if levels is not None else len(found[-1]) > 1:
        below = found[-1]
        found.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return found


def local_proofs(levels: list[list[str]], fanout: int) -> tuple[pa.Array, np.ndarray]:
    """The steps beside every node below the top, and for each leaf the numbers of its steps."""
    left, right, places, before = [], [], [], 0
    leaves = np.arange(len(levels[0]))
    for nodes in levels[:-1]:
        for i in range(len(nodes)):
            run = i - i % fanout
            left.append("".join(nodes[run:i]))
            right.append("".join(nodes[i + 1 : run + fanout]))
        places.append(before + leaves // fanout ** len(places))
        before += len(nodes)
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(STEP))
    return steps, np.stack(places, axis=1) if places else np.zeros((len(leaves), 0), np.int64)


def exchange(state: DataFrame, fanout: int, width: int) -> DataFrame:
    """One round: blocks ``width`` apart, one under each child of a node, swap digests and hash the node.

    Where the last child holds fewer blocks than the others, they answer several groups each.
    """
    child, place = F.floor(F.col("block") / width), F.col("block") % width
    growing = F.col("blocks") > width
    held = F.when(growing, F.least(F.lit(width), F.col("blocks") - child * width)).otherwise(width)
    sent = state.select("tree", F.floor(child / fanout).alias("node"), F.explode(F.sequence(place, F.lit(width - 1).cast("long"), held.cast("long"))).alias("place"),
                        F.struct(child.alias("child"), place.alias("home"), "block", "blocks", "digest", "upper").alias("one"))
    met = sent.groupBy("tree", "node", "place").agg(F.sort_array(F.collect_list("one")).alias("met"))
    each = met.select("tree", "met", F.explode(F.filter("met", lambda one: one.home == F.col("place"))).alias("own"))

    def joined(wanted) -> Column:
        return F.array_join(F.transform(F.filter("met", wanted), lambda one: one.digest), "")

    step = F.struct(joined(lambda one: one.child < F.col("own.child")).alias("left"), joined(lambda one: one.child > F.col("own.child")).alias("right"))
    grew = F.col("own.blocks") > width
    return each.select("tree", "own.block", "own.blocks",
                       F.when(grew, F.sha2(joined(lambda one: F.lit(True)), 256)).otherwise(F.col("own.digest")).alias("digest"),
                       F.when(grew, F.concat("own.upper", F.array(step))).otherwise(F.col("own.upper")).alias("upper"))


def block_proofs(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """What every block knows after the last round: ``digest``, its tree's root, and ``upper``, its proof above the block.

    ``nodes`` has ``tree``, ``block``, ``place`` (from 0) and ``digest``.
    """
    def top(table: pa.Table) -> pa.Table:
        digests = table.sort_by("place").column("digest").to_pylist()
        alone, among = climb(digests, fanout)[-1], climb(digests, fanout, levels)[-1]
        return table.slice(0, 1).select(["tree", "block"]).append_column("alone", pa.array(alone)).append_column("among", pa.array(among))

    tops = nodes.select("tree", "block", "place", "digest").groupBy("tree", "block").applyInArrow(top, "tree string, block long, alone string, among string")
    tops = saved(tops, "merkle-blocks")
    state = tops.join(tops.groupBy("tree").agg((F.max("block") + 1).alias("blocks")), "tree").select(
        "tree", "block", "blocks", F.when(F.col("blocks") > 1, F.col("among")).otherwise(F.col("alone")).alias("digest"),
        F.array().cast(f"array<{STEP_SQL}>").alias("upper"))
    most, width = tops.agg(F.max("block") + 1).first()[0] or 0, 1
    while width < most:
        state = saved(exchange(state, fanout, width), "merkle-blocks")
        width *= fanout
    return state


def in_blocks(leaves: DataFrame, order: list[str], fanout: int, levels: int) -> DataFrame:
    """Number the leaves of each tree by ``order`` and deal them out to blocks."""
    placed = row_number(leaves, ["tree"], [(name, False, False) for name in order], "place")
    return saved(placed.withColumn("place", F.col("place") - 1).withColumn("block", F.floor(F.col("place") / fanout**levels)), "merkle-leaves")


def prove(nodes: DataFrame, known: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with ``proof``, the steps within the block and then those of ``upper``, and the other columns of ``known``.

    ``known`` has one row for each block: ``tree``, ``block``, ``blocks``, ``upper`` and more.
    """
    keys, more = ["tree", "block"], [f for f in known.schema.fields if f.name not in ("tree", "block", "blocks", "upper")]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*nodes.schema.fields, *more])

    def steps(members: pa.Table, block: pa.Table) -> pa.Table:
        members = members.sort_by("place")
        several = block.column("blocks")[0].as_py() > 1
        own, places = local_proofs(climb(members.column("digest").to_pylist(), fanout, levels if several else None), fanout)
        upper = block.column("upper").combine_chunks().flatten().cast(STEP)
        places = np.concatenate([places, np.tile(len(own) + np.arange(len(upper)), (len(places), 1))], axis=1)
        taken = pa.concat_arrays([own, upper]).take(pa.array(places.ravel()))
        bounds = pa.array(np.arange(len(places) + 1) * places.shape[1], pa.int32())
        for field in more:
            members = members.append_column(field.name, pa.repeat(block.column(field.name)[0], len(members)))
        return members.append_column("proof", pa.ListArray.from_arrays(bounds, taken))

    return nodes.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(steps, f"{types}, proof array<{STEP_SQL}>")


def manifest(leaves: DataFrame, tree: str = "lang", order: str = "doc_id", fanout: int = 2, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their digest as ``leaf``.

    Rows belong to one tree for each value of ``tree``, null first and the others by their bytes, and are leaves
    by ``order``. All columns of ``leaves`` are kept.
    """
    kept = leaves.columns
    key = F.coalesce(F.concat(F.lit("="), F.col(f"row.{tree}").cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"))
    rows = saved(rows.select(key.alias("tree"), F.col(f"row.{order}").alias("id"), F.col("row.leaf").alias("digest"), "row"), "merkle-leaves")
    nodes = in_blocks(rows, ["id", "digest"], fanout, levels)
    known = block_proofs(nodes, fanout, levels)

    roots = known.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    roots = in_blocks(roots, ["id"], fanout, levels)
    above = block_proofs(roots, fanout, levels).withColumnRenamed("digest", "root")
    above = saved(prove(roots, above, fanout, levels).select(F.col("id").alias("tree"), "root", "proof"), "merkle-roots")

    known = known.join(above, "tree").select("tree", "block", "blocks", F.concat("upper", "proof").alias("upper"), F.col("digest").alias("subroot"), "root")
    return prove(nodes, known, fanout, levels).select("row.*", "subroot", "root", "proof")


def compare_received(docs: DataFrame, columns: list[str], received: dict[str, str], tree: str = "lang", order: str = "doc_id", fanout: int = 2) -> DataFrame:
    """Check rows that may have changed on their way against the manifest of what was sent.

    ``received`` maps columns to those that hold what arrived in their place. ``verified`` says whether
    the row that arrived still leads to the root, and ``folded_root`` is where it leads.
    """
    changed = F.lit(False)
    for sent, arrived in received.items():
        changed |= ~F.col(sent).eqNullSafe(F.col(arrived))
    leaves = docs.select(F.col(order).alias("doc_id"), F.col(tree).alias("tree_of"), leaf(columns).alias("leaf"), F.when(changed, leaf(columns, received)).alias("arrived"))
    found = manifest(leaves, "tree_of", "doc_id", fanout).withColumn("folded_root", fold(F.coalesce("arrived", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.left, step.right)), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
