import random
from collections import defaultdict

from basketry.llm import lines
from basketry.session import run_folder

BLANKS = " \t\n\x0b\x0c\r"


def expected(documents, at_least=2, length=10):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    holders = defaultdict(set)
    for i, (_, text) in enumerate(documents):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, (doc, text) in enumerate(documents):
        parts = (text or "").split("\n")
        first = lambda line: min(holders[key(line)], key=lambda j: (documents[j][0] is None, documents[j][0] or 0))
        kept = [p for p in parts if len(key(p)) < length or len(holders[key(p)]) < at_least or first(p) == i]
        out.append((doc, "\n".join(kept), len(parts), len(parts) - len(kept)))
    return sorted(out, key=str)


def got(frame, **options):
    return sorted((tuple(r)[1:] for r in lines.drop_shared_lines(frame, **options).collect()), key=str)


def test_same_lines_as_counting_by_hand(spark):
    draw = random.Random(2)
    words = ["Subscribe now!", "subscribe NOW!", "Über uns und Éa", "über uns und Éa", "short", "", " ", "a line\tof text", "123456789", "1234567890", "zeile\x0b mit"]
    line = lambda: draw.choice(["", " ", "\t", "\r", "\x0c "]) + draw.choice(words) + draw.choice(["", "", "\r", " x", str(draw.randrange(9))])
    documents = [(i, "\n".join(line() for _ in range(draw.randrange(9)))) for i in range(150)]
    documents += [(900, None), (901, ""), (None, "a line only a row without id\nSubscribe now!"), (902, "Subscribe now!\n" * 30_000)]
    frame = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, row int, key string")
    assert got(frame) == expected(documents)
    assert got(frame, min_documents=9, min_length=3) == expected(documents, 9, 3)


def test_one_of_repeated_rows_keeps_its_lines(spark):
    path = run_folder(spark, "documents")
    spark.createDataFrame([(1, "a line that repeats")] * 3, "doc_id long, text string").write.parquet(path)
    assert [r[3] for r in got(spark.read.parquet(path))] == [1, 1, 0] or sorted(r[3] for r in got(spark.read.parquet(path))) == [0, 1, 1]


def test_empty_table(spark):
    assert got(spark.createDataFrame([], "doc_id long, text string")) == []
