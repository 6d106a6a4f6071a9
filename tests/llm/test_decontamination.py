import random
import re

from basketry.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(doc, items, span=13):
    have, hit, ids = words(doc), set(), set()
    for item, text in items:
        w = words(text)
        n = min(span, len(w))
        grams = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(have) - n + 1):
            if n and tuple(have[i : i + n]) in grams:
                hit |= set(range(i, i + n))
                if item is not None:
                    ids.add(str(item))
    return len(have), len(hit), sorted(ids)


def test_matches_word_by_word_comparison(spark):
    draw = random.Random(3)
    say = lambda n, of=40: " ".join(f"w{draw.randrange(of)}é" for _ in range(n))
    items = [(i, say(draw.choice([1, 2, 5, 9, 12, 13, 14, 40]), 400)) for i in range(30)]
    items += [(90, None), (91, ""), (92, "!!"), (93, "the the the"), (94, items[0][1]), (None, say(20))]
    docs = [(0, None), (1, ""), (2, " .. "), (3, "THE the, The the"), (4, "the"), (5, "x " * 50)]
    for i in range(6, 120):
        text = items[draw.randrange(30)][1].split()
        cut = draw.randrange(len(text))
        docs.append((i, " ".join([say(draw.randrange(30)), *text[cut : cut + draw.randrange(1, 40)], say(5), *text]).upper()))
    docs.append(docs[-1])
    got = find_contamination(
        spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id long, text string, length int"),
        spark.createDataFrame([(a, b, 1) for a, b in items], "item_id long, text string, row int"),
    ).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted((i, *expected(t, items)) for i, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:] for r in find_contamination(docs, none).collect()] == [(1, 2, 0, [])]
    assert find_contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
