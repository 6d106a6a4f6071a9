import random
import zlib

import corpus_pipeline
from basketry.session import run_folder


def test_stages_drop_what_they_should(spark):
    say = lambda k, n=80: " ".join(f"{'abcdefghij'[(i * k) % 10]}{'aeiou'[(i + k) % 5]}{'lmnrst'[(i * i + k) % 6]}" for i in range(n))
    docs = [(i, say(i), "en", "s", 1) for i in range(1, 30)]
    docs += [(100, say(3), "en", "s", 1), (101, say(4) + "  ", None, None, None), (102, None, "en", "s", 1), (103, "123", "en", "s", 1)]
    docs += [(104, say(31), "en", "s", 1), (5, docs[4][1], "en", "s", 1)]
    folder = run_folder(spark, "tables")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, say(31, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, folder).collect()
    ids = sorted(r["doc_id"] for r in kept)
    assert len(set(ids)) == len(ids) and not set(ids) & {100, 102, 103, 104} and {3, 5} <= set(ids)
    assert all(r["lossless"] and r["token_ids"] for r in kept)


def test_clean_documents_stay_without_labels(spark):
    draw = random.Random(3)
    docs = [(i, " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(60)), None) for i in range(40)]
    folder = run_folder(spark, "tables")
    spark.createDataFrame(docs + [(90, "12 !", None), (91, None, None)], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "nothing of this occurs")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()) == list(range(40))


def test_short_documents_stay_and_long_ambiguous_ones_go(spark):
    learned = [i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 4 != 2][:40]  # both languages with equal weight
    docs = [(i, ["kato mire ", "pulu seff "][n % 2] * 9, ["aa", "bb"][n % 2]) for n, i in enumerate(learned)]
    docs += [(50, "xyz", None), (51, "é", None), (52, "xyz " * 40, None), (53, "...", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.identify_language(spark, frame, "").collect()}
    assert kept == {*learned, 50, 51}


def test_extra_columns_come_out_unchanged(spark):
    docs = [(i, f"some words of text number {i}", "en", "x", i, 0.5 * i) for i in range(20)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, has_letter string, language long, score double")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, frame, "")
        assert kept.columns == frame.columns and sorted(map(tuple, kept.collect())) == docs


def test_empty_tables_and_very_long_texts(spark):
    folder = run_folder(spark, "tables")
    kind = "doc_id long, text string, lang string"
    spark.createDataFrame([], kind).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
    draw = random.Random(5)
    long = " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(200_000))
    spark.createDataFrame([(1, long, "en"), (2, "a short text", "en")], kind).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert {r["doc_id"]: r["lossless"] for r in corpus_pipeline.run(spark, folder).collect()} == {1: True, 2: True}
