"""All people, addresses and numbers in these texts are made up for the tests."""

import random
import re

from basketry.llm import personal_data as pii

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def expected(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == 2 and not (12 <= len(digits) <= 19 and pii.luhn(digits)):
                continue
            if kind == 3 and not 9 <= len(digits) <= 15:
                continue
            found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_marked_mentions_match_plain_patterns():
    draw = random.Random(6)
    parts = ["@", ".", "a", "b.c", "-", "+", " ", "(", ")", "0", "12", "255", "256", "4111 1111 1111 1111", "4539578763621486", "é", "+1 (555) 555-0123", "x@y.example", "%", "0.0.0.0"]
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 12)))
        assert pii.marked(text) == expected(text), text


def test_repeated_mentions_without_their_mark(spark):
    texts = [
        "Call +1 (555) 555-0123 now. Later: 1 555 555 0123, not 1 555 555 0999.",
        "Mail 🙂 jo.doe7@mail.example; Jo.Doe7 answers. So does jo.",
        "1 555 555 0123 alone",
        None,
        "",
        "+1 (555) 555-0123; " * 5000 + "1-555-555-0123",
    ]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r["id"]: [(s["kind"], texts[r["id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in pii.find_personal_data(frame).collect()}
    assert got[0] == [("phone", "+1 (555) 555-0123"), ("phone", "1 555 555 0123")]
    assert got[1] == [("email", "jo.doe7@mail.example"), ("email", "Jo.Doe7")]
    assert got[2] == got[3] == got[4] == []
    assert len(got[5]) == 5001
    assert pii.find_personal_data(frame.limit(0)).count() == 0


def test_parts_of_marked_mentions(spark):
    texts = [
        "Call +1 (017) 555-7713 today. In 2020 (017) 555-7713 was free, and 555-7714 too.",
        "Write to annasmith@x.example, or ask annasmith at the desk.",
        "Mail info@x.example for info about it.",
        *["Mail a.b@x.example, the info is there, info for all"] * 200,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: [(texts[r["id"]][s["start"] : s["end"]], s["marked"]) for s in r["spans"]] for r in pii.find_personal_data(frame).collect()}
    assert got[0] == [("+1 (017) 555-7713", True), ("(017) 555-7713", False)]
    assert got[1] == [("annasmith@x.example", True), ("annasmith", False)]
    assert got[2] == [("info@x.example", True)]


def test_long_runs_of_digits():
    zeros = "0" * 5000
    assert pii.marked(f"{zeros}.1.1.1") == [(0, 1, 5006)]
    assert pii.marked(f"{zeros}7.1.1.1 1.2.3.{zeros}") == [(0, 1, 5007), (5008, 1, 10014)]
    assert pii.marked("9" * 5000 + ".1.1.1") == []
