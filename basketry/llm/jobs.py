"""The operators applied to the tables of a folder, one function for each job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    language,
    licences,
    lines,
    manifest,
    periodic,
    personal_data,
    quality,
    repeats,
    secrets,
    simhash,
)
from basketry.llm.tables import read_documents
from basketry.session import run_folder


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items."""
    found = decontamination.find_contamination(
        read_documents(spark, folder), read_documents(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, starting from an empty index."""
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "digest-index"))
    return index.add_in_parts(read_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(read_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks()
    texts = read_documents(spark, folder).select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.round_trip(texts, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    documents = read_documents(spark, folder)
    model = language.fit(documents.where(~held_out()), "lang")
    return language.predict(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "ambiguous"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labelled ones."""
    documents = read_documents(spark, folder)
    labels = read_documents(spark, folder, "labels").where(~held_out())
    model = quality.fit(documents, labels, "quality")
    return quality.score(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"),
    )


def _joined(spans):
    """``kind:start:end`` of each span."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _span_columns(found: DataFrame, base: list[str], by_pattern=lambda s: F.lit(True)) -> DataFrame:
    """Counts and a digest of the spans of the ``base`` kinds that patterns found, and all spans as text."""

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: (s["kind"] == kind) & by_pattern(s))).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, base),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(base) & by_pattern(s))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other credentials."""
    return _span_columns(secrets.find_secrets(read_documents(spark, folder)), ["assign", "access", "hex"])


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or contains."""
    found = licences.find_licences(read_documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "licences", "sentences")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds addresses, card numbers and phone numbers."""
    found = personal_data.find_personal_data(read_documents(spark, folder))
    return _span_columns(found, personal_data.KINDS, lambda s: s["marked"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    return repeats.remove_repeats(read_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that an earlier document holds too."""
    return lines.drop_shared_lines(read_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of repeated words in each document, the one with the most repeats, and a digest of the text without repeats."""
    found = periodic.collapse_runs(documents)
    # Equal shares of whole numbers are equal doubles, so ties are exact.
    in_order = lambda run: F.struct(
        (run["length"] / run["period"]).alias("times"), (-run["start"]).alias("early"), (-run["period"]).alias("short"), run["length"].alias("length")
    )
    best = found.withColumn("best", F.array_max(F.transform("runs", in_order)))
    start, length, period = -F.col("best.early"), F.col("best.length"), -F.col("best.short")
    row = lambda run: F.concat(run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","), run["period"].cast("string"), F.lit("\n"))
    return best.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", row), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def checked_witnesses(documents: DataFrame, leaf: Column, received: Column) -> DataFrame:
    """Each document's place in the manifest of ``documents``, and whether the copy that was ``received`` of it fits there."""
    proven = manifest.witnesses(documents.withColumn("_received", received), leaf, also=("_received",))
    return proven.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
        manifest.folded(F.col("_received"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
