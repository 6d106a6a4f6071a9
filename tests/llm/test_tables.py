"""Rows keep their names however Spark splits the files."""

import pytest
from pyspark.sql import functions as F

from basketry.llm import licences, repeats, secrets
from basketry.llm.tables import from_files, numbered, without_rows
from basketry.session import run_folder


@pytest.fixture
def folder(spark):
    # The passwords are made up for the test.
    shared = "the same long passage stands in several of these texts and is cut out of each " * 4
    texts = [(i, f"text {i} " + (f"password = {'k' * 12}{i}" if i % 3 == 0 else shared if i % 3 == 1 else f"Licensed under the MIT license. {i}")) for i in range(600)]
    path = run_folder(spark, "documents")
    spark.createDataFrame(texts, "doc_id long, text string").repartition(6).write.parquet(path)
    return path


def spread(spark, tasks):
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", tasks)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)


@pytest.mark.parametrize("operator", [secrets.find_secrets, licences.find_licences, repeats.remove_repeats], ids=lambda f: f.__name__)
def test_results_stay_with_their_rows(spark, folder, operator):
    try:
        spread(spark, 1)
        documents = spark.read.parquet(folder)
        expected = sorted(map(str, operator(documents).drop("row").collect()))
        found = operator(documents)
        spread(spark, 7)
        assert sorted(map(str, found.drop("row").collect())) == expected
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_dropping_rows_keeps_columns_and_repeated_rows(spark):
    documents = from_files(spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, "y")], "row long, text string, document string"))
    named = numbered(documents, text="text")
    assert named.select("row").distinct().count() == 3
    left = without_rows(documents, named.where(F.col("text").isNull()))
    assert left.columns == documents.columns and [tuple(r) for r in left.collect()] == [(1, "a", "x")] * 2
