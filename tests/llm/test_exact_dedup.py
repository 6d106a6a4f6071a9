import hashlib
import re

from basketry.llm.exact_dedup import DigestIndex
from basketry.llm.tables import from_files
from basketry.session import run_folder


def test_batches_against_the_index(spark):
    rows = [(5, "a  b"), (3, "a\n b"), (4, "a b"), (7, None), (6, ""), (8, " "), (9, "\t\r"), (3, "a\n b"), (None, "z"), (2, "z "), (1, "x " * 50000)]
    schema = "doc_id long, text string, row string, digest int, id int"
    # Rows are named by their files, so the batch that is added twice must be one table.
    batch = from_files(spark.createDataFrame([(i, t, "r", 1, 2) for i, t in rows], schema))
    path = run_folder(spark, "index")
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    first = DigestIndex(spark, path, buckets=4).add(batch).collect()
    assert len(first) == len(rows)
    for r in first:
        same = [i for i, t in rows if hashlib.sha256(norm(t).encode()).digest() == bytes(r["digest"])]
        assert r["id"] in same and r["group_size"] == len(same)
        assert r["keep_id"] == min((i for i in same if i is not None), default=None)
    assert sorted(r["id"] or 0 for r in first if r["kept"]) == [0, 1, 2, 3, 6, 8]
    again = DigestIndex(spark, path, buckets=4).add(batch).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    later = spark.createDataFrame([(1, "a b"), (20, "new"), (21, "new")], "doc_id long, text string")
    got = {r["id"]: (r["keep_id"], r["kept"]) for r in DigestIndex(spark, path, buckets=4).add(later).collect()}
    assert got == {1: (3, False), 20: (20, True), 21: (20, False)}


def test_parts_give_the_answer_of_the_whole_table(spark):
    rows = [(n * 7 % 100, "x" * (n % 9)) for n in range(200)] + [(None, "xx"), (None, "new")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = run_folder(spark, "documents")
    frame.write.parquet(path)
    frame = spark.read.parquet(path)
    whole = DigestIndex(spark, run_folder(spark, "index"), buckets=2).add(frame).collect()
    parts = DigestIndex(spark, run_folder(spark, "index"), buckets=2).add_in_parts(frame).collect()
    assert sorted(map(str, parts)) == sorted(map(str, whole)) and sum(r["kept"] for r in parts) == 10


def test_a_part_adds_one_file_to_each_bucket(spark):
    """Also where shuffles have more partitions than the index has buckets."""
    frame = spark.range(400).selectExpr("id AS doc_id", "string(id % 300) AS text")
    path = run_folder(spark, "index")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = DigestIndex(spark, path, buckets=3).add_in_parts(frame, parts=2)
        assert found.where("kept").count() == 300
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(path).inputFiles()) <= 2 * 3


def test_empty_batch(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert DigestIndex(spark, run_folder(spark, "index"), buckets=2).add(none).count() == 0
    assert DigestIndex(spark, run_folder(spark, "index"), buckets=2).add_in_parts(none).count() == 0
