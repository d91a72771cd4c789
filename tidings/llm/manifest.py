"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each row.

The rows of a group, in order, are the leaves of its tree; runs of eight nodes
become one, until a single node remains. The groups' roots are the leaves of one
more tree. Trees are cut into blocks of some thousand nodes, so a tree of any size is
reduced block by block. On the way back every block meets the one node above it, which
brings the path from there to the root; the block then adds its own levels and
folds each row's hash up to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table
from .components import stored

RUN = 8
#: Levels of a block, which has up to RUN ** LEVELS nodes.
LEVELS = 4
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in front so that no two rows read the same; null is ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined_hash(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The root that follows from a leaf and its proof: on each level the leaf's side takes the place of ``*``."""
    for siblings in proof:
        leaf = joined_hash([siblings.replace("*", leaf)])
    return leaf


def reduced(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The levels of a block, lowest first, up to its one node. In a tree of ``size`` nodes that goes on, all blocks are equally high."""
    levels = [digests]
    while len(levels[-1]) > 1 or (size > RUN**height and len(levels) <= height):
        below = levels[-1]
        levels.append([joined_hash(below[i : i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def proofs(rows: pd.DataFrame, above: pd.DataFrame, height: int) -> list[list[str]]:
    """For each node of a block, its siblings on every level up to the root; ``above`` has the part beyond the block."""
    paths = [list(above["proof"].iloc[0])]
    for level in reversed(reduced(rows["digest"].tolist(), rows["size"].iloc[0], height)[:-1]):
        runs = [level[i - i % RUN : i] + ["*"] + level[i + 1 : i - i % RUN + RUN] for i in range(len(level))]
        paths = [["".join(run), *paths[i // RUN]] for i, run in enumerate(runs)]
    return paths


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 0 on within ``group``, and ``size``, the rows of the group. No group meets in one task."""
    sort = ["group", *order]
    ranged = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    ranged = stored(ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "leaves")
    parts = ranged.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part")) - F.col("n")
    parts = parts.select("group", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return ranged.join(parts, ["group", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def block(height: int) -> Column:
    return F.expr(f"place div {RUN**height}").alias("block")


def reductions(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (group, place, size, digest), then the blocks' roots, and so on until every group has one node."""

    def root(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        top = reduced(rows.sort_values("place")["digest"].tolist(), size, height)[-1]
        return pd.DataFrame({"group": [keys[0]], "place": [keys[1]], "size": [-(-size // RUN**height)], "digest": top})

    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        below = levels[-1].select("group", "place", "size", "digest")
        levels.append(stored(below.groupBy("group", block(height)).applyInPandas(root, below.schema), "nodes"))
    return levels


def with_proofs(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """(group, place, proof, subroot, root) of the second level of nodes and below; ``tops`` has these for the groups' roots."""

    def proven(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        return rows[["group", "place"]].assign(proof=proofs(rows, above, height), subroot=above["subroot"].iloc[0], root=above["root"].iloc[0])

    for level in reversed(levels):
        nodes = level.select("group", "place", "size", "digest")
        tops = nodes.groupBy("group", block(height)).cogroup(tops.groupBy("group", "place")).applyInPandas(proven, tops.schema)
    return tops


def merkle_manifest(
    docs: DataFrame, fields: Sequence[str], group: str = "lang", order: str = "doc_id", received: dict[str, Column] | None = None, height: int = LEVELS
) -> DataFrame:
    """(order, leaf, subroot, root, proof, folded_root, verified) for every row of ``docs``.

    A leaf hashes the ``fields``. The leaves of each ``group`` value ascend by
    the integer column ``order``; groups ascend by their UTF-8 bytes, null first.
    ``proof`` has one text for each level up to the root: the hashes of the run,
    with ``*`` for the one on the row's own side. ``received`` gives fields as
    they came back from elsewhere: ``folded_root`` follows from them and the
    proof, and ``verified`` tells whether it is the root.

    Null values count as such, also in ``order``, where they come first. Rows
    with the same ``order`` follow by their hashes. Other columns are ignored;
    an empty table gives no rows.
    """
    arrived = [(received or {}).get(name, F.col(name)) for name in fields]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(
        name.alias("group"), F.col(order).cast("long").alias("key"), row_hash([F.col(f) for f in fields]).alias("digest"), row_hash(arrived).alias("received")
    )
    levels = reductions(numbered(leaves, "key", "digest", "received"), height)
    subroots = levels[-1].select("group", "digest")
    forest = reductions(numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), "name"), height)
    none = F.array().cast("array<string>")
    top = forest[-1].select("group", "place", none.alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    proven = with_proofs(forest[:-1], top, height).join(forest[0].select("place", "name", "digest"), "place")
    above = stored(proven.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root"), "nodes")
    above = with_proofs(levels[1:-1], above, height)

    def folded(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        found = proofs(rows, above, height)
        root = above["root"].iloc[0]
        roots = [fold(leaf, proof) for leaf, proof in zip(rows["received"], found)]
        return pd.DataFrame(
            {
                "key": rows["key"].astype("Int64"),
                "leaf": rows["digest"],
                "subroot": above["subroot"].iloc[0],
                "root": root,
                "proof": found,
                "folded_root": roots,
                "verified": [r == root for r in roots],
            }
        )

    schema = "key long, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean"
    nodes = levels[0].select("group", "place", "size", "digest", "received", "key")
    result = nodes.groupBy("group", block(height)).cogroup(above.groupBy("group", "place")).applyInPandas(folded, schema)
    return result.withColumnRenamed("key", order)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the documents table, checked against a copy in which every third text or so came back in small letters."""
    docs = read_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    received = {"text": F.when(changed, F.translate("text", CAPITALS, SMALL)).otherwise(F.col("text"))}
    found = merkle_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], received=received)
    siblings = F.replace(F.array_join("proof", ""), F.lit("*"), F.lit(""))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
