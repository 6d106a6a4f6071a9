import random
from collections import Counter

import numpy as np
import pytest

from basketry.llm import repeats


def expected(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((kept, len(t), int(gone.sum()), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))))
    return out


def test_suffix_order():
    draw = random.Random(1)
    for letters in ("ab", "a", "abcdefgh\x00"):
        for size in (1, 2, 50, 700):
            text = "".join(draw.choices(letters, k=size)).encode()
            order = repeats.suffix_order(np.frombuffer(text, np.uint8), 200)
            assert [text[i : i + 200] for i in order] == sorted(text[i : i + 200] for i in range(size))


@pytest.mark.parametrize("together", [800, 3, 1])
def test_same_bytes_as_counting_every_string(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    draw = random.Random(together)
    say = lambda n: "".join(draw.choices("abcdé 🙂", k=n))
    shared = [say(draw.randrange(150, 500)) for _ in range(6)]
    texts = [None, "", "a" * 199, "a" * 200, "b" * 450, "xy" * 300, "short"]
    for _ in range(70):
        part = draw.choice(shared)
        cut = draw.randrange(len(part) // 2)
        texts.append(say(draw.randrange(3)) + part[cut:] + say(draw.randrange(60)) + draw.choice(shared)[: draw.randrange(10, 400)])
    texts += texts[-3:]
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int, row int")
    got = {r["id"]: tuple([bytes(r["kept"]), *r[2:]]) for r in repeats.remove_repeats(frame).collect()}
    assert got == dict(enumerate(expected([(t or "").encode() for t in texts], 200)))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
