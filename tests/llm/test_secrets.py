"""All credentials in these texts are made up for the tests."""

import random
import re

from basketry.llm import secrets

ODD = [None, "", "token", "token=", "token=secret:abcdefghijklmnop", "🙂é PassWord \"= 'abcDEF123456xyz' deadbeefdeadbeef", "AKIAAKIA" + "Z9" * 9]
ODD += ["secret: aaaaaaaaaaaa,token=bbbbbbbbbbbbb", "0123456789abcdef" * 5000 + " api_key=" + "x" * 50, "-----BEGIN RSA PRIVATE KEY-----", "ſecret=aaaaaaaaaaaaaaa"]

#: Runs of any length; too short ones are dropped afterwards.
ANY_LENGTH = {"access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}


def expected(text):
    found = []
    for number, rule in enumerate(secrets.RULES, 1):
        for m in re.finditer(ANY_LENGTH.get(rule.kind, rule.regex), text or "", re.ASCII):
            if len(m[rule.value]) >= rule.shortest:
                found.append((m.start(), number, rule.kind, m.end()))
    return sorted(found)


def test_same_spans_as_reading_every_text_with_every_rule(spark):
    draw = random.Random(8)
    parts = ["token", "secret", "API_KEY", "apikey", "passwd", "=", ": ", "'", '"', " ", "AKIA", "ABCDEFGH12345678", "abcdef0123456789", "ghp_" + "a1" * 20, "é", "🙂", "\n", "xoxb-1234567890-abcdefghij", "pass"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randrange(1, 14))) for _ in range(400)]
    frame = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], "doc_id long, text string, row int, kinds string")
    got = {r["id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(frame).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_trigrams_that_a_match_must_hold():
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [{frozenset({"aki", "kia"})}]
    assert secrets.trigram_query("x(?i:abcd|EFG)?z+") == []
    assert secrets.trigram_query("(?i:abcd|EFG)[0-9]+key") == [{frozenset({"abc", "bcd"}), frozenset({"efg"})}, {frozenset({"key"})}]


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
