import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from basketry.llm import periodic


def expected(words):
    """All runs, by trying every period."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    runs.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(texts):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    rows = [row for found in periodic._search([batch]) for row in found.to_pylist()]
    assert [r["id"] for r in rows] == list(range(len(texts)))
    for text, row in zip(texts, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected(words)
        assert [tuple(r.values()) for r in row["runs"]] == runs
        assert (row["n_words"], row["collapsed"]) == (len(words), collapsed(words, runs))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 30)), max_size=6), max_size=4))
def test_repeated_pieces(texts):
    check([" ".join("".join(piece * times for piece, times in parts)) for parts in texts])


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_random_words(letters):
    draw = random.Random(letters)
    for _ in range(60):
        texts = []
        for _ in range(4):
            words = [str(draw.randrange(letters)) for _ in range(draw.randrange(150))]
            at, period = draw.randrange(len(words) + 1), draw.randrange(1, 40)
            words[at:at] = (words[:period] or ["x"]) * draw.randrange(7)
            texts.append(draw.choice([" ", "\n\t", "  "]).join(words))
        check(texts)


def test_odd_texts():
    say = lambda n: " ".join(f"w{i * i % 9973}" for i in range(n))
    check([None, "", " \n", "a", "é b " * 40, "a b " * 5000, say(3000), (say(700) + " ") * 4, "\x0b" + "x\x0c" * 23, "x " * 24, " ".join([say(9)] * 3)])


def test_documents(spark):
    frame = spark.createDataFrame([(1, "go on " * 20 + "stop", 5), (1, "go on " * 20 + "stop", 5), (None, None, 6)], "doc_id long, text string, runs int")
    rows = periodic.collapse_runs(frame).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 41, [(0, 40, 2)], "go on stop")] * 2 + [(None, 0, [], "")]
    assert periodic.collapse_runs(frame.limit(0)).count() == 0
