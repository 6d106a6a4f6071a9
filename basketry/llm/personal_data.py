"""Find personal data with a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  The same
person's number or name often stands in the text again without the mark that a pattern
needs, such as the plus of a phone number or the domain of an address, and often only in
part, such as a number without its country code.  In a text with a marked mention, each
other number group and word is a mention too.  Neighbouring mentions share a potential,
and so do those with the same digits or name, and those where one is the end of the
other's digits or a part of its name, however far apart; loopy message passing settles
the labels of a document together.  What the patterns found keeps its label.

The potentials are learned from the corpus.  An unmarked mention that resembles no marked
one counts as no personal data there, which also shows how common each word and number
is: a common word that repeats a name does so by chance.

Marked spans are leftmost and don't overlap within a kind.  Positions count code points,
the end is exclusive.  A null or empty text has no spans.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import blocks
from basketry.llm.tables import ROW, numbered

KINDS = ["email", "ip", "card", "phone"]
#: The label of mentions that are no personal data.
OTHER = len(KINDS)
SPAN_TYPE = "array<struct<start:int,number:int,kind:string,end:int,marked:boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+")
_NAME_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
#: What may stand between the groups of one number.
_BETWEEN = re.compile(r"[ ().-]{1,3}")
_NOT_LETTER = re.compile(r"[^a-z]+")
_NOT_DIGIT = re.compile(r"[^0-9]")
ROUNDS = 10
SPREAD = 5  # labels
#: The label of unmarked mentions that resemble a marked one, until they are settled.
OPEN = -1
#: No phone or card number with its leading zeros is longer.
LONGEST = 24  # digits
BINS = 1 << 16
#: So many unmarked mentions are taken to be personal, whatever they look like; how many marked ones there are doesn't tell.
PERSONAL = 0.001


@dataclass
class Field:
    links: np.ndarray  # log-potentials of label pairs: neighbours, same identity, similar identity
    common: np.ndarray  # share of each hashed word or number among mentions that are no personal data


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(t - 9 * (t > 9) for t in twice)) % 10 == 0


def marked(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the patterns find."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _NAME_SIGNS:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _identity(text: str, start: int, kind: int, end: int) -> str:
    """What repeated mentions have in common: the name of an address, or the digits."""
    part = text[start:end]
    return part.split("@")[0].lower() if kind == 0 else _NOT_DIGIT.sub("", part)


def _forms(known: list[tuple]) -> dict[str, dict[int, str]]:
    """The ways to repeat the marked mentions, whole or in part: for each, the kinds and one identity of each kind."""
    forms: dict[str, dict[int, str]] = {}
    for kind, identity in sorted({(m[1], m[3]) for m in known if m[1] != 1}):
        parts = [identity, *_NOT_LETTER.split(identity)] if kind == 0 else [identity[i:] for i in range(len(identity))]
        for part in filter(None, parts):
            forms.setdefault(part, {}).setdefault(kind, identity)
        forms[identity][kind] = identity
    return forms


def _numbers(text: str, taken: bytearray, forms: dict) -> list[tuple[int, int, str]]:
    """``start, end, digits`` of unmarked numbers; groups are joined where together they repeat a marked number."""
    groups = [
        m.span()
        for m in _DIGITS.finditer(text)
        if not taken[m.start()] and not text[m.start() - 1 : m.start()].isalpha() and not text[m.end() : m.end() + 1].isalpha()
    ]
    out, i = [], 0
    while i < len(groups):
        start, end = groups[i]
        last, digits, found = i, "", text[start:end].lstrip("0")
        for j in range(i, len(groups)):
            if j > i and not _BETWEEN.fullmatch(text, groups[j - 1][1], groups[j][0]):
                break
            digits += text[slice(*groups[j])]
            if len(digits) > LONGEST:
                break
            if digits.lstrip("0") in forms:
                last, end, found = j, groups[j][1], digits.lstrip("0")
        if text[start - 1 : start] == "(" and ")" in text[start:end]:
            start -= 1
        out.append((start, end, found))
        i = last + 1
    return out


def mentions(text: str, known: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int, int, str]], dict[str, dict[int, str]]]:
    """``start, label, end, identity`` of all mentions in a text with marked ones, and the ways to repeat the marked ones.

    Unmarked mentions are ``OPEN`` if they repeat a marked one, whole or in part, else ``OTHER``.
    """
    out = [(start, kind, end, _identity(text, start, kind, end)) for start, kind, end in known]
    forms, taken = _forms(out), bytearray(len(text))
    for start, _, end in known:
        taken[start:end] = b"\1" * (end - start)
    free = _numbers(text, taken, forms)
    for m in _NAME_BEFORE.finditer(text):
        word = m[0].rstrip("._%+-")
        start, end = m.start(), m.start() + len(word)
        if _NOT_LETTER.sub("", word.lower()) and taken.find(1, start, end) < 0 and not (text[start - 1 : start] + text[end : end + 1]).isalnum():
            free.append((start, end, word.lower()))
    out += [(start, OPEN if identity in forms else OTHER, end, identity) for start, end, identity in free]
    return sorted(out), forms


def links(found: list[tuple[int, int, int, str]], forms: dict[str, dict[int, str]]) -> list[tuple[int, int, int]]:
    """Pairs of neighbours (0), of each mention with the last one of the same identity (1), and with marked ones it is part of (2)."""
    pairs, last = [(i, i + 1, 0) for i in range(len(found) - 1)], {}
    marks = {(label, identity): i for i, (_, label, _, identity) in enumerate(found) if 0 <= label < OTHER}
    for i, (_, label, _, identity) in enumerate(found):
        if label != OTHER:
            if identity in last:
                pairs.append((last[identity], i, 1))
            last[identity] = i
            for kind, whole in forms.get(identity, {}).items():
                if (kind, whole) != (label, identity) and (label == OPEN or whole != identity):
                    pairs.append((marks[kind, whole], i, 1 if whole == identity else 2))
    return pairs


def learn(documents: DataFrame, text: str = "text") -> Field:
    """Learn from all documents with a marked mention.

    Whether an open mention is personal is not known, so links to it are not counted.
    The driver receives a count for each pair of labels and each of ``BINS`` hashes at most.
    """

    def count(batches):
        seen: Counter = Counter()
        for batch, _, _ in blocks(batches):
            for value in batch.column("text"):
                known = value.as_py() and marked(value.as_py())
                if known:
                    found, forms = mentions(value.as_py(), known)
                    labels = [m[1] for m in found]
                    seen.update((link, labels[a], labels[b]) for a, b, link in links(found, forms) if labels[a] >= 0 <= labels[b])
                    seen.update((3, crc32(m[3].encode()) % BINS, 0) for m in found if m[1] == OTHER)
        yield pa.RecordBatch.from_pandas(pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["link", "a", "b", "n"]).astype("int64"))

    rows = documents.select(F.col(text).alias("text")).mapInArrow(count, "link long, a long, b long, n long")
    total = rows.groupBy("link", "a", "b").agg(F.sum("n").alias("n")).toPandas()
    counts, common = np.zeros((3, SPREAD, SPREAD)), np.zeros(BINS)
    for link in range(3):
        part = total[total["link"] == link]
        np.add.at(counts[link], (part["a"], part["b"]), part["n"])
    counts += counts.transpose(0, 2, 1)
    words = total[total["link"] == 3]
    common[words["a"].to_numpy(int)] = words["n"].to_numpy(float)
    near = counts[0].sum(axis=0)
    potentials = np.empty_like(counts)
    potentials[0] = np.log((counts[0] + 1) / (np.outer(near, near) / max(near.sum(), 1) + 1))
    shares = counts[1:] + 1 + 8 * np.eye(SPREAD)  # before any data, a repeated mention is taken to mean the same
    shares /= shares.sum(axis=(1, 2), keepdims=True)
    potentials[1:] = np.log(shares) - np.log(shares.sum(axis=1, keepdims=True)) - np.log(shares.sum(axis=2, keepdims=True))
    return Field(potentials, common / max(common.sum(), 1))


def settle(found: list[tuple[int, int, int, str]], forms: dict[str, dict[int, str]], field: Field) -> np.ndarray:
    """The likeliest label of each mention after message passing in both directions of every link."""
    pairs = [p for p in links(found, forms) if OPEN in (found[p[0]][1], found[p[1]][1])]  # others can change no label
    potentials = field.links
    own = np.full((len(found), SPREAD), -50.0)
    for i, (_, label, _, identity) in enumerate(found):
        if label != OPEN:
            own[i, label] = 0
        else:
            kinds = list(forms[identity])
            own[i, kinds] = np.log(PERSONAL / len(forms))
            by_chance = field.common[crc32(identity.encode()) % BINS] + 10.0 ** -len(identity)
            own[i, OTHER] = np.log(by_chance)
    source = np.array([p[0] for p in pairs] + [p[1] for p in pairs], int)
    target = np.array([p[1] for p in pairs] + [p[0] for p in pairs], int)
    tables = np.concatenate([potentials[[p[2] for p in pairs]], potentials[[p[2] for p in pairs]].transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(pairs))
    sent = np.zeros((len(source), SPREAD))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        told = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + tables, axis=1)
        sent = (sent + told - np.logaddexp.reduce(told, axis=1, keepdims=True)) / 2
    belief = own.copy()
    np.add.at(belief, target, sent)
    return belief.argmax(axis=1)


def spans_of(text: str, field: Field) -> list[tuple[int, int, int, bool]]:
    """``start, kind, end`` of each span, and whether a pattern found it."""
    known = marked(text)
    spans = [(*m, True) for m in known]
    found, forms = mentions(text, known) if known else ([], {})
    if any(m[1] == OPEN for m in found):
        labels = settle(found, forms, field)
        spans += [(m[0], int(k), m[2], False) for m, k in zip(found, labels) if m[1] == OPEN and k != OTHER]
    return sorted(spans)


def find_personal_data(documents: DataFrame, field: Field | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, id, spans`` for each document: ``start, number, kind, end, marked`` of each span, in this order.

    ``marked`` tells what a pattern found from what the field added.  Learns the field from
    ``documents`` unless it is given.
    """
    field = learn(documents, text) if field is None else field
    rows = numbered(documents, id=doc_id, text=text)

    def run(batches):
        for batch, _, _ in blocks(batches):
            spans = [
                [{"start": a, "number": k + 1, "kind": KINDS[k], "end": b, "marked": m} for a, k, b, m in spans_of(t.as_py() or "", field)]
                for t in batch.column("text")
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("number", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("marked", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), pa.array(spans, kind)], names=["row", "id", "spans"])

    return rows.mapInArrow(run, f"row {ROW}, id {rows.schema['id'].dataType.simpleString()}, spans {SPAN_TYPE}")
