import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from basketry.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(document):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in document[:3]])


def root_and_siblings(nodes):
    """The root of a list of digests, and what each one meets on its way up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(nodes):
                siblings[i].append(nodes[place ^ 1])
            at[i] = place // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(documents):
    order = lambda d: (d[1] is not None, (d[1] or "").encode(), d[0] is None, d[0] or 0, leaf(d))
    groups = [[leaf(d) for d in g] for _, g in groupby(sorted(documents, key=order), key=lambda d: d[1])]
    trees = [root_and_siblings(g) for g in groups]
    root, tops = root_and_siblings([t[0] for t in trees])
    return sorted(
        (node, tree[0], root, digest(*below, *above)) for group, tree, above in zip(groups, trees, tops) for node, below in zip(group, tree[1])
    )


@pytest.mark.parametrize("levels", [12, 2, 1])
def test_same_tree_as_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    draw = random.Random(levels)
    documents = [(i, draw.choice([None, "", "de", "en", "en", "én", "z"]), draw.choice([None, "", "text", "é 🙂"]), i % 5) for i in range(90)]
    documents += [(7, "en", "again", 0)] * 2 + [(None, "en", None, 1), (None, None, None, 1), (500, "alone", "x" * 300_000, 2)]
    frame = spark.createDataFrame(documents, "doc_id long, lang string, text string, size int")
    found = manifest.witnesses(frame, manifest.leaf(*map(F.col, FIELDS)), also=("size",))
    rows = found.select(
        "leaf", "subroot", "root", manifest.witness_digest("witness"), manifest.folded(F.col("leaf"), F.col("witness")), manifest.folded(F.lit("0" * 64), F.col("witness")), "size"
    ).collect()
    assert sorted(tuple(r)[:4] for r in rows) == expected(documents)
    assert all(r[4] == r["root"] != r[5] for r in rows) and sorted(r["size"] for r in rows) == sorted(d[3] for d in documents)


def test_one_document_and_none(spark):
    frame = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    only = manifest.witnesses(frame, manifest.leaf(*map(F.col, FIELDS))).first()
    assert only["leaf"] == only["subroot"] == only["root"] == leaf((1, "en", "a")) and only["witness"] == []
    assert manifest.witnesses(frame.limit(0), manifest.leaf(*map(F.col, FIELDS))).count() == 0
