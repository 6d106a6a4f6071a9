"""Find credentials in texts, through an inverted index of trigrams.

From each rule's regular expression follow trigrams that any match must hold, as a
condition of ANDs and ORs.  An index lists the texts that hold each of these trigrams;
intersecting its lists leaves the texts that a rule has to read.  A rule without such
trigrams, like one for hexadecimal digits, reads every text.

All steps are DataFrame operations.  Matches are the leftmost ones that don't overlap,
for each rule by itself; those with too short a value are dropped afterwards.  A null or
empty text has none.  Positions count code points, the end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import numbered
from basketry.session import staged


@dataclass(frozen=True)
class Rule:
    kind: str
    regex: str
    shortest: int
    value: int = 0  # group that must have the length


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    # A run of one class of characters is matched whole, so its length can stand in the expression.
    Rule("access", r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
]
ALTERNATIVES = 64


def _strings(items) -> set[str] | None:
    """All strings that a part of an expression can match, in lower case, if they are few."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            more = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            more = _strings(value[3])
        elif kind is op.BRANCH:
            parts = [_strings(part) for part in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif kind is op.MAX_REPEAT and value[1] == 1:
            more = _strings(value[2])
            more = more and (more | {""} if value[0] == 0 else more)
        else:
            return None
        if more is None or len(found) * len(more) > ALTERNATIVES:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(regex: str) -> list[set[frozenset[str]]]:
    """Conditions that hold for each text with a match: of every set in the list, all the
    trigrams of one member occur in the text in lower case."""
    clauses, run = [], {""}
    for item in [*_parser.parse(regex), None]:
        more = item and _strings([item])
        if more and len(run) * len(more) <= ALTERNATIVES:
            run = {a + b for a in run for b in more}
            continue
        grams = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in grams:
            clauses.append({g for g in grams if not any(other < g for other in grams)})
        run = more or {""}
    return clauses


def _any(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def candidates(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``row, kind`` for each text that a rule with trigrams has to read."""
    queries = {rule.kind: trigram_query(rule.regex) for rule in rules}
    grams = sorted({g for clauses in queries.values() for clause in clauses for part in clause for g in part})
    held = F.array(*[F.when(F.contains(F.col("lower"), F.lit(g)), F.lit(g)) for g in grams])
    index = staged(
        documents.select("row", F.lower("text").alias("lower")).select("row", F.explode(F.array_compact(held)).alias("trigram")),
        "trigram-index",
    )
    found = index.groupBy("row").agg(F.collect_set("trigram").alias("held"))  # of the few trigrams in the index
    has_all = lambda part: F.size(F.array_except(F.array(*map(F.lit, sorted(part))), "held")) == 0
    kinds = [
        F.when(reduce(lambda a, b: a & b, [_any(map(has_all, clause)) for clause in clauses]), F.lit(kind))
        for kind, clauses in queries.items()
    ]
    return found.select("row", F.array_compact(F.array(*kinds)).alias("kinds")).where("size(kinds) > 0")


def _matches(rule: Rule) -> Column:
    """Each match of a rule with the number of characters between it and the one before."""
    part = lambda group: F.regexp_extract_all("text", F.lit(rf"\G([\s\S]*?)({rule.regex})"), F.lit(group))
    return F.transform(
        F.arrays_zip(part(1).alias("gap"), part(2).alias("match")),
        lambda m: F.struct(
            F.lit(rule.kind).alias("kind"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["match"]).alias("size"),
            (F.length(F.regexp_extract(m["match"], rule.regex, rule.value)) >= rule.shortest).alias("counts"),
        ),
    )


def _located(texts: DataFrame, rules: list[Rule], applies) -> DataFrame:
    """``row, kind, start, end`` of the matches of rules, each tried where ``applies(rule)`` holds."""
    found = F.concat(*[F.when(applies(rule), _matches(rule)).otherwise(F.expr("array()")) for rule in rules])
    so_far = Window.partitionBy("row", "m.kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(so_far)
    return (
        texts.select("row", F.posexplode(found).alias("place", "m"))
        .select("row", "m.kind", (end - F.col("m.size")).alias("start"), end.alias("end"), "m.counts")
        .where("counts")
        .drop("counts")
    )


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``row, id, spans`` for each document: its matches as ``start, number, kind, end``, in this order.

    ``number`` is the place of the kind in ``rules``.
    """
    rows = numbered(documents, id=doc_id, text=text)
    indexed = [rule for rule in rules if trigram_query(rule.regex)]
    scanned = [rule for rule in rules if rule not in indexed]
    parts = []
    if indexed:
        chosen = staged(candidates(rows, indexed), "candidates")
        parts.append(_located(rows.join(chosen, "row"), indexed, lambda rule: F.array_contains("kinds", rule.kind)))
    if scanned:
        parts.append(_located(rows, scanned, lambda rule: F.col("text").rlike(rule.regex)))
    number = F.array_position(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("kind"))
    spans = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", number.alias("number"), "kind", "end"))).alias("spans"))
    )
    return rows.select("row", "id").join(staged(spans, "secrets"), "row", "left").withColumn("spans", F.coalesce("spans", F.expr("array()")))
