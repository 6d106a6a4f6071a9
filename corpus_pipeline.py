"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the tables; ``run`` writes what a stage returns and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import byte_bpe, decontamination, exact_dedup, jobs, language, simhash
from basketry.llm.tables import from_files, read_documents, without_rows
from basketry.session import run_folder, staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that are ambiguous though long enough to tell their language.

    Without any labelled document no language can be told, and all documents with a letter stay.
    """
    model = language.fit(docs.where(~jobs.held_out()), "lang")
    if not model.languages:
        return docs.where(language.has_letter())
    # Under other names, no column of the documents can clash with those that are added.
    names = [f"_{place}" for place in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    found = language.predict(docs.toDF(*names), model, text)
    unclear = F.col("ambiguous") & language.has_full_evidence(text)
    return found.where(language.has_letter(text) & ~unclear).select(names).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal text, keep the first."""
    docs = from_files(docs)
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "digest-index"))
    return without_rows(docs, index.add(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    docs = from_files(docs)
    groups = staged(simhash.near_duplicates(docs), "near-duplicates")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "row"))["row"].alias("row"))
    return without_rows(docs, groups.join(first, "row", "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    docs = from_files(docs)
    found = decontamination.find_contamination(docs, read_documents(spark, sf_dir, "benchmark"))
    return without_rows(docs, found.where(decontamination.is_contaminated()))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, and whether they decode to its text."""
    decoded = byte_bpe.round_trip(docs, byte_bpe.read_ranks())
    return decoded.withColumn("lossless", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
