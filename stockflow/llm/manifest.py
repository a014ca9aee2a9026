"""A Merkle tree over the documents, with a proof for each of them.

Each language has a tree over its documents in order of their ids; the roots of these
trees are the leaves of a top tree.  To find the proofs, every node starts with its
sibling, which is the segment towards its parent.  Nodes then take over the segment of the
ancestor that theirs ends at.  Each such self-join doubles the distance, until the
segments of all leaves reach the root.

Digests are the lower-case hexadecimal SHA-256 of digests or values joined as text.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import materialize

#: One task hashes so many levels of a subtree at once (at most 2 ** LEVELS nodes of the lowest).
LEVELS = 12
#: A node's segment is copied for every 2 ** SPREAD leaves that take it over, so that no task gets them all.
SPREAD = 14
TOP = -1  # number of the top tree


def record_digest(columns: dict[str, Column]) -> Column:
    """Digest of a record: ``-`` for each null, else its bytes in UTF-8, a colon and the value."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``index``, the place from 0 of each row in its group; rows come back stored."""
    sort = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    ranged = materialize(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                         .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each group in each partition.
    starts = (ranged.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_in"),
                      (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (ranged.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
            .withColumn("index", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_group", "_in", "_shift"))


def subtree(nodes: pa.Table, levels: int) -> pa.Table:
    """Hash neighbouring nodes of one level upwards, over so many levels or to the tree's root.

    Returns every node with its ``side`` (``l``, ``r``, or ``-`` without a sibling) and
    ``sibling``.  Both are null for those on the last level.
    """
    nodes = nodes.sort_by("index")
    tree, height, level, first = (nodes[c][0].as_py() for c in ("tree", "height", "level", "index"))
    digests, out = nodes["digest"].to_pylist(), []
    last = min(height, level + levels)
    for up in range(level, last):
        for k, digest in enumerate(digests):
            other = k ^ 1
            out.append((up, first + k, digest, "lr"[k & 1], digests[other]) if other < len(digests)
                       else (up, first + k, digest, "-", ""))
        digests = [sha256("".join(digests[k:k + 2]).encode()).hexdigest() for k in range(0, len(digests), 2)]
        first >>= 1
    out += [(last, first + k, digest, None, None) for k, digest in enumerate(digests)]
    ups, *rest = map(list, zip(*out))
    same = [[value] * len(out) for value in (tree, height)]
    return pa.table([*same, ups, *rest], schema=pa.schema([("tree", pa.int64()), ("height", pa.int32()), ("level", pa.int32()), ("index", pa.int64()),
                                                           ("digest", pa.string()), ("side", pa.string()), ("sibling", pa.string())]))


def grow(leaves: DataFrame, tallest: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots with their siblings, and the roots, from (tree, height, index, digest)."""
    below, tops, lowest = [], [], leaves.withColumn("level", F.lit(0))
    for _ in range(0, max(1, tallest), levels):
        grown = materialize(lowest.groupBy("tree", F.shiftright("index", levels)).applyInArrow(
            lambda nodes: subtree(nodes, levels), "tree bigint, height int, level int, index bigint, digest string, side string, sibling string"))
        below.append(grown.where("side is not null"))
        tops.append(grown.where("side is null and level = height").select("tree", "digest"))
        lowest = grown.where("side is null and level < height").drop("side", "sibling")
    return reduce(DataFrame.unionAll, below), reduce(DataFrame.unionAll, tops)


def leaf_segments(nodes: DataFrame, tallest: int, spread: int) -> DataFrame:
    """(tree, index, sides, siblings) of each leaf up to its root, by doubling the distance of all segments.

    ``sides`` has a letter per level.  ``siblings`` holds the digests, as bytes, of the
    levels that have one.
    """
    nodes = nodes.select("tree", "height", "level", "index", F.col("side").alias("sides"), F.unhex("sibling").alias("siblings"))
    distance = 1
    while distance < tallest:
        shift = max(0, distance - spread)
        # Only levels that are multiples of the new distance are still needed below.
        lower = nodes.where(F.col("level") % (2 * distance) == 0)
        arrived = F.col("level") + distance >= F.col("height")
        ancestors = (nodes.where(F.col("level") % (2 * distance) == distance)
                     .select(F.col("tree").alias("_tree"), (F.col("level") - distance).alias("_level"),
                             F.col("index").alias("_index"), F.col("sides").alias("_sides"), F.col("siblings").alias("_siblings"),
                             F.explode(F.sequence(F.lit(0), F.lit((1 << shift) - 1))).alias("_copy")))
        joined = (lower.where(~arrived)
                  .join(ancestors, (F.col("tree") == F.col("_tree")) & (F.col("level") == F.col("_level"))
                        & (F.shiftright("index", distance) == F.col("_index"))
                        & (F.shiftright("index", distance - shift).bitwiseAND(F.lit((1 << shift) - 1)) == F.col("_copy")))
                  .select("tree", "height", "level", "index", F.concat("sides", "_sides").alias("sides"),
                          F.concat("siblings", "_siblings").alias("siblings")))
        nodes = materialize(lower.where(arrived).unionAll(joined))
        distance *= 2
    return nodes.where("level = 0").select("tree", "index", "sides", "siblings")


def folded(leaf: Column, sides: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    def up(state: Column, side: Column) -> Column:
        digest, at = state["digest"], state["at"]
        sibling = F.lower(F.hex(F.substring(siblings, at, F.lit(32))))
        text = F.when(side == "l", F.concat(digest, sibling)).when(side == "r", F.concat(sibling, digest)).otherwise(digest)
        return F.struct(F.sha2(text, 256).alias("digest"), F.when(side == "-", at).otherwise(at + 32).alias("at"))

    steps = F.filter(F.split(sides, ""), lambda side: side != "")
    return F.aggregate(steps, F.struct(leaf.alias("digest"), F.lit(1).alias("at")), up, lambda state: state["digest"])


def prove_documents(docs: DataFrame, tampered: Column, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                    counter: str = "n_chars", levels: int = LEVELS, spread: int = SPREAD) -> DataFrame:
    """Digests and proofs of all documents, and whether each still proves after tampering.

    Where ``tampered`` is true, ``counter`` is raised by one before the check.  Returns
    ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``, ``proof_sha256`` (digest
    of all siblings from the leaf up), ``folded_root`` (from the perhaps tampered leaf) and
    ``verified``.  Null is a language of its own and comes first, as null ids do.  Repeated
    rows and ids are leaves of their own, in order of their digests.  An empty table gives no rows.
    """
    original = {c: docs[c] for c in columns}
    found = F.when(tampered, record_digest(original | {counter: docs[counter] + 1}))
    leaves = numbered(docs.select(docs["doc_id"], docs["lang"], record_digest(original).alias("leaf"),
                                  found.alias("_found")), "lang", ["doc_id", "leaf"])
    sizes = leaves.groupBy("lang").agg(F.count("*").alias("n")).withColumn("_all", F.lit(0))
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0).cast("int")  # levels above the leaves
    trees = materialize(numbered(sizes, "_all", ["lang"])
                        .select(F.col("lang").alias("_lang"), F.col("index").alias("tree"), height.alias("height"), "n"))
    tallest, count = trees.agg(F.max("height"), F.count("*")).first()
    top_height = max(0, count - 1).bit_length()
    block = F.shiftright("index", spread)
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.shiftright(F.col("n") - 1, spread)))
    # A language may hold most documents, so its row is copied for each block of them.
    leaves = materialize(leaves.withColumn("_block", block)
                         .join(trees.withColumn("_of", blocks), F.col("lang").eqNullSafe(F.col("_lang"))
                               & (F.col("_block") == F.col("_of")))
                         .select("doc_id", "leaf", "_found", "tree", "height", "index"))
    nodes, subroots = grow(leaves.select("tree", "height", "index", F.col("leaf").alias("digest")), tallest or 0, levels)
    top = subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(top_height).alias("height"), F.col("tree").alias("index"),
                          "digest")
    top_nodes, root = grow(top, top_height, levels)
    root_row = root.first()
    segments = leaf_segments(nodes, tallest or 0, spread)
    top_segments = leaf_segments(top_nodes, top_height, spread)
    upper = (subroots.withColumnRenamed("digest", "subroot")
             .join(top_segments.select(F.col("index").alias("tree"), F.col("sides").alias("_sides"),
                                       F.col("siblings").alias("_siblings")), "tree", "left")
             .join(trees.select("tree", "n"), "tree").withColumn("_block", blocks).drop("n"))
    sides = F.concat(F.coalesce("sides", F.lit("")), F.coalesce("_sides", F.lit("")))
    siblings = F.concat(F.coalesce("siblings", F.lit(b"")), F.coalesce("_siblings", F.lit(b"")))
    return (leaves.join(segments, ["tree", "index"], "left").withColumn("_block", block).join(upper, ["tree", "_block"])
            .select("doc_id", "leaf", "_found", "subroot", F.lit(root_row["digest"] if root_row else None).cast("string").alias("root"),
                    sides.alias("sides"), siblings.alias("siblings"))
            .withColumn("proof_sha256", F.sha2(F.lower(F.hex("siblings")), 256))
            .withColumn("folded_root", folded(F.coalesce("_found", "leaf"), F.col("sides"), F.col("siblings")))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
