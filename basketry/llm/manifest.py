"""A Merkle manifest of a dataset: one root digest, and for each document a witness that it belongs to it.

Each document is a leaf.  The leaves of a group, in the order of their ids, form a tree in which two
neighbours at a time become the digest of both, and a last one without a neighbour the digest of
itself.  The groups' roots, in the order of the groups, form the tree above.

Leaves are appended one by one.  Subtrees of equal size that stand side by side are joined at once, and
the witness of every leaf in them grows by the other subtree's digest.  Blocks of 4096 leaves are
built apart from each other, and their roots are appended to the next tree in the same way, so a task
never holds more than the open subtrees of one block.

A null field differs from an empty one.  A null group comes first and a null id last; rows that repeat an
id stand in the order of their digests, and equal rows are leaves of their own.  An empty table has no root.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.ranking import positions
from basketry.session import staged

#: Levels of the subtrees that are built apart from each other.
LEVELS = 12
#: The digests that stood before and after a node at each level, from the leaf up; both are null beside a lone node.
WITNESS = T.ArrayType(T.StructType([T.StructField("before", T.BinaryType()), T.StructField("after", T.BinaryType())]))


def leaf(*fields: Column) -> Column:
    """The digest of a document: each field as its number of bytes, a colon and its value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _text(digest: Column) -> Column:
    return F.coalesce(F.lower(F.hex(digest)), F.lit(""))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, at: F.sha2(F.concat(_text(at["before"]), node, _text(at["after"])), 256))


def witness_digest(witness: Column) -> Column:
    """One digest of a whole witness."""
    return F.sha2(F.array_join(F.transform(witness, lambda at: F.concat(_text(at["before"]), _text(at["after"]))), ""), 256)


class OpenTrees:
    """The subtrees of a block that wait for a neighbour, largest first, and the witness of each node so far."""

    def __init__(self):
        self.trees: list[tuple[int, str, int]] = []  # level, digest, first node
        self.witnesses: list[list[tuple[str | None, str | None]]] = []

    def append(self, digest: str) -> None:
        self.trees.append((0, digest, len(self.witnesses)))
        self.witnesses.append([])
        self._join()

    def _join(self) -> None:
        while len(self.trees) > 1 and self.trees[-1][0] == self.trees[-2][0]:
            (level, left, first), (_, right, middle) = self.trees[-2:]
            for witness in self.witnesses[first:middle]:
                witness.append((None, right))
            for witness in self.witnesses[middle:]:
                witness.append((left, None))
            self.trees[-2:] = [(level + 1, sha256((left + right).encode()).hexdigest(), first)]

    def close(self, level: int = 0) -> str:
        """The root, after raising what has no neighbour, to ``level`` at least."""
        while len(self.trees) > 1 or self.trees[0][0] < level:
            at, digest, first = self.trees[-1]
            for witness in self.witnesses[first:]:
                witness.append((None, None))
            self.trees[-1] = (at + 1, sha256(digest.encode()).hexdigest(), first)
            self._join()
        return self.trees[0][1]


def _blocks(levels: int):
    """Arrow function over ordered nodes: their witness within their block of ``levels`` levels, and the block's root beside its first node."""

    def done(block: OpenTrees, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = pa.concat_batches(parts)
        root = block.close(levels if nodes.column("size")[0].as_py() > 1 << levels else 0)
        steps = [step for witness in block.witnesses for step in witness]
        sides = [pa.array([step[side] and bytes.fromhex(step[side]) for step in steps], pa.binary()) for side in (0, 1)]
        ends = np.cumsum([0, *map(len, block.witnesses)]).astype(np.int32)
        witnesses = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(sides, ["before", "after"]))
        roots = pa.array([root] + [None] * (nodes.num_rows - 1), pa.string())
        return pa.RecordBatch.from_arrays([*nodes.columns, witnesses, roots], names=[*nodes.schema.names, "witness", "root"])

    def run(batches):
        block, parts, last = OpenTrees(), [], None
        for batch in batches:
            tree, number = (np.asarray(batch.column(name)) for name in ("tree", "block"))
            edges = np.flatnonzero((np.diff(tree) != 0) | (np.diff(number) != 0)) + 1
            for begin, end in zip([0, *edges], [*edges, batch.num_rows]):
                if begin == end:
                    continue
                if last not in (None, (tree[begin], number[begin])):
                    yield done(block, parts)
                    block, parts = OpenTrees(), []
                last = (tree[begin], number[begin])
                parts.append(batch.slice(begin, end - begin))
                for digest in parts[-1].column("digest").to_pylist():
                    block.append(digest)
        if parts:
            yield done(block, parts)

    return run


def _witnessed(nodes: DataFrame) -> DataFrame:
    """``nodes``, whose ``place`` in a ``tree`` of a ``size`` is known, with their ``witness`` and ``root``."""
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = nodes.withColumn("block", F.floor(F.col("place") / (1 << LEVELS)))
    schema = T.StructType([*nodes.schema, T.StructField("witness", WITNESS), T.StructField("root", T.StringType())])
    ordered = nodes.repartition(tasks, "tree", "block").sortWithinPartitions("tree", "place")
    grown = staged(ordered.mapInArrow(_blocks(LEVELS), schema), "subtrees")
    roots = grown.where("root is not null").select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << LEVELS)).alias("size"), F.col("root").alias("digest")
    )
    if roots.where("size > 1").isEmpty():
        above = roots.select("tree", "place", F.array().cast(WITNESS).alias("above"), F.col("digest").alias("root"))
    else:
        above = _witnessed(roots).select("tree", "place", F.col("witness").alias("above"), "root")
    return (
        grown.drop("root")
        .join(above.withColumnRenamed("place", "block"), ["tree", "block"])
        .withColumn("witness", F.concat("witness", "above"))
        .drop("above", "block")
    )


def witnesses(documents: DataFrame, digest: Column, group: str = "lang", doc_id: str = "doc_id", also: tuple[str, ...] = ()) -> DataFrame:
    """``id, leaf, subroot, root, witness`` for each document, and the columns ``also`` of it.

    ``digest`` is the documents' :func:`leaf`.  ``subroot`` is the root of the document's group.
    """
    extra = F.struct(F.lit(True).alias("_"), *also).alias("extra")
    leaves = staged(documents.select(F.col(group).alias("of"), F.col(doc_id).alias("id"), digest.alias("digest"), extra), "leaves")
    ordered = positions(leaves, F.col("of").asc_nulls_first(), F.col("id").asc_nulls_last(), F.col("digest"))
    ordered = staged(ordered, "ordered-leaves")
    groups = ordered.groupBy("of").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    groups = staged(positions(groups, F.col("tree")), "groups")
    named = groups.select(F.col("of").alias("group"), "tree", "size")
    below = _witnessed(
        ordered.join(named, F.col("of").eqNullSafe(F.col("group"))).select(
            "tree", (F.col("position") - F.col("tree")).alias("place"), "size", "digest", "id", "extra"
        )
    )
    subroots = below.where("place = 0").select("tree", F.col("root").alias("digest")).join(groups, "tree")
    top = _witnessed(
        subroots.select(
            "digest", F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("place"), F.lit(groups.count()).cast("long").alias("size"), F.col("tree").alias("of")
        )
    ).select(F.col("of").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top"))
    return below.join(top, "tree").select(
        "id",
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("witness", "above").alias("witness"),
        *[F.col("extra")[name].alias(name) for name in also],
    )
