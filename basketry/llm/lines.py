"""Remove lines that many documents share, such as menus, notices and signatures.

Lines are equal when they agree without blanks at both ends and with A-Z in lower case.
Each document's different lines are hashed and counted, so a line counts once for a document
however often it stands there.  Lines found in at least ``min_documents`` documents are dropped
everywhere but in the document with the smallest id, which keeps all of its own.  Short lines
always stay.

A null text is one empty line.  Of rows that repeat the smallest id, one keeps its lines; a
null id comes last.  Only hashes and places are shuffled to find the lines, so a line that a
third of all documents hold is counted in parts before it is moved.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import numbered
from basketry.session import staged

MIN_DOCUMENTS = 2
MIN_LENGTH = 10
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What equal lines have in common."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _cut(batches):
    """The lines of each text that are not dropped."""
    for batch in batches:
        texts, dropped = batch.column("text").cast(pa.large_binary()), batch.column("dropped")
        kept, lines = [], []
        for text, places in zip(texts, dropped):
            parts = (text.as_py() or b"").split(b"\n")
            lines.append(len(parts))
            gone = set(places.as_py() or ())
            kept.append(b"\n".join([part for place, part in enumerate(parts) if place not in gone] if gone else parts))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("id"),
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(lines, pa.int64()),
                pa.array([len(places) if places.is_valid else 0 for places in dropped], pa.int64()),
            ],
            names=["row", "id", "kept", "n_lines", "n_dropped"],
        )


def drop_shared_lines(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """``row, id, kept, n_lines, n_dropped`` for each document; ``kept`` is its text without the shared lines."""
    rows = numbered(documents, id=doc_id, text=text)
    keys = F.transform(F.split(F.coalesce("text", F.lit("")), "\n", -1), line_key)
    long_enough = lambda key: F.length(key) >= min_length
    digest = F.unhex(F.md5("key")).alias("digest")
    shared = staged(
        rows.select("row", "id", F.explode(F.array_distinct(F.filter(keys, long_enough))).alias("key"))
        .select("row", "id", digest)
        .groupBy("digest")
        .agg(F.count("*").alias("documents"), F.min(F.struct(F.isnull("id"), "id", "row"))["row"].alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("digest", "keeper"),
        "shared-lines",
    )
    dropped = staged(
        rows.select("row", F.posexplode(keys).alias("place", "key"))
        .where(long_enough(F.col("key")))
        .select("row", "place", digest)
        .join(shared, "digest")
        .where("row != keeper")
        .groupBy("row")
        .agg(F.collect_list("place").alias("dropped")),
        "dropped-lines",
    )
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    # Lists of places take little room in a file but much in memory, so they are never broadcast by their file's size.
    return rows.join(dropped.hint("merge"), "row", "left").mapInArrow(
        _cut, f"row {types['row']}, id {types['id']}, kept string, n_lines long, n_dropped long"
    )
