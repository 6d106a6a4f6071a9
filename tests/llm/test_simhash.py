import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from basketry.llm import simhash


def expected_print(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id in reach over links of two bits, by comparing each with each."""
    label = dict(prints and {i: i for i, _ in prints})
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_codewords_shared_by_words_within_two_bits():
    draw = np.random.default_rng(1)
    words = draw.integers(0, 1 << 23, 5000)
    other = words ^ (1 << draw.integers(0, 23, 5000)) ^ (1 << draw.integers(0, 23, 5000))
    for a, b in zip(simhash.codewords_near(words), simhash.codewords_near(other)):
        assert set(a[a >= 0]) & set(b[b >= 0])


def test_every_pair_within_two_bits_shares_a_key():
    draw = np.random.default_rng(2)
    a = draw.integers(-(1 << 63), (1 << 63) - 1, 3000)
    b = a ^ (np.int64(1) << draw.integers(0, 64, 3000)) ^ (np.int64(1) << draw.integers(0, 64, 3000))
    keys = []
    for prints in (a, b):
        held = [set() for _ in prints]
        for key, owner in zip(*simhash.segment_keys(prints)):
            held[owner].add(key)
        keys.append(held)
    assert all(x & y for x, y in zip(*keys))


@pytest.mark.parametrize("limit", [32, 2])
def test_groups_match_comparison_of_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "COMPARED_AT_MOST", limit)
    draw = random.Random(5)
    texts = [None, "", "  ", "one", "ONE", "one two", "É é", "a b c d"]
    for _ in range(12):
        words = [f"w{draw.randrange(9999)}" for _ in range(150)]
        for _ in range(8):
            if draw.random() < 0.5:
                words[draw.randrange(150)] = "new"
            texts.append(" ".join(words))
    rows = [(i + 1, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, fingerprint int, id int")
    got = {r["id"]: r for r in simhash.near_duplicates(frame).collect()}
    prints = [(i, expected_print(t)) for i, t in rows]
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == dict(prints)
    assert {i: r["component_id"] for i, r in got.items()} == groups(prints)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
