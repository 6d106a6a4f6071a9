"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch of
documents is reduced to one row for each digest, which a sort-merge anti-join
compares with the index without moving the index; what is new is appended.

Two texts are equal when they are identical after each run of white space became
one space; null counts as the empty text.  Of equal texts the row with the smallest
id stays, and of rows that repeat this id, one.  A null id comes last.  A batch
that is added again gets the same answer as the first time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import numbered
from basketry.session import staged

#: Parts in which a large table enters an index.
PARTS = 4


def normalised(text):
    """White-space runs other than a single space become one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """The digests of all texts seen so far, in folder ``path``; an existing folder is continued.

    ``buckets`` must be the same for every use of a folder.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.buckets = buckets
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.spark = spark

    def add(self, documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Add a batch; ``row, id, keep_id, group_size, kept, digest`` for each of its rows.

        ``group_size`` counts the batch's rows with this text.
        """
        return self._add(self._digests(documents, doc_id, text), F.lit(0), 1)

    def add_in_parts(self, documents: DataFrame, doc_id: str = "doc_id", text: str = "text", parts: int = PARTS) -> DataFrame:
        """Add a large table of numeric ids part by part, smallest ids first; the answer is that of :meth:`add` for the whole table.

        A text that an earlier part holds is matched by the index and moves no further, and a run that stops
        has lost one part only: added again, the parts before it get the same answer.
        """
        rows = self._digests(documents, doc_id, text)
        edges = sorted(set(rows.agg(F.percentile_approx("id", [n / parts for n in range(1, parts)])).first()[0] or []))
        part = F.lit(0)
        for edge in edges:
            part = part + F.when(F.col("id") <= edge, 0).otherwise(1)  # null ids come last
        return self._add(rows, part, len(edges) + 1)

    def _digests(self, documents: DataFrame, doc_id: str, text: str) -> DataFrame:
        """``row, id, digest`` of each document; the texts are read this once."""
        digest = F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")
        return staged(numbered(documents, id=doc_id, text=text).select("row", "id", digest), "digests")

    def _add(self, rows: DataFrame, part: Column, parts: int) -> DataFrame:
        """Append the texts of each part that the index lacks, then answer for all ``rows`` from the index.

        The texts are staged, so they come to each join in no order and are dealt out by the index's buckets,
        however many partitions a shuffle has otherwise.  The index stays where it is, and a bucket gets one file.
        """
        first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first")
        texts = staged(rows.groupBy(part.alias("part"), "digest").agg(first, F.count("*").alias("size")), "texts")
        for n in range(parts):
            new = texts.where(F.col("part") == n).join(self._index(), "digest", "left_anti")
            new.select("digest", F.col("first.id").alias("keep_id")).write.insertInto(self.name)
        known = texts.join(self._index(), "digest").groupBy("digest").agg(
            F.first("keep_id").alias("keep_id"), F.min("first").alias("first"), F.sum("size").alias("group_size")
        )
        first_row = F.when(F.expr("first.id <=> keep_id"), F.col("first.row")).alias("keep_row")
        answer = staged(known.select("digest", "group_size", "keep_id", first_row), "answers")
        return rows.join(answer, "digest").select(
            "row", "id", "keep_id", "group_size", F.expr("row <=> keep_row").alias("kept"), "digest"
        )

    def _index(self) -> DataFrame:
        return self.spark.table(self.name).hint("merge")
