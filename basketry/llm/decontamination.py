"""Find documents that contain passages of a benchmark, by winnowing.

A passage is a window of ``span`` consecutive words of an item; an item with
fewer words is one window.  Every run of ``span`` words is represented by the
smallest hash among its short word grams.  A shared run has the same smallest
gram on both sides, so joining these fingerprints finds every shared run.  The
joined places are then extended to whole windows, which are compared by a
second 64-bit hash.

Rows: a null or empty text has no words and no hits.  Repeated rows each get
their own result.  An item whose id is null counts as a source of hits but is
not listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.hashing import SpanHasher, blocks, mix, winnow, word_spans
from basketry.llm.tables import ROW, numbered
from basketry.session import staged

SPAN = 13

#: Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in _LOWER])


def _fingerprint_rows(span: int, lengths: list[int] | None):
    """Arrow function: a row for each fingerprint with the windows it stands for.

    ``lengths`` are the window lengths to look for; None takes each text as an
    item, whose one length follows from its words.  The rows of length 0 carry
    each text's number of words in ``start``.
    """

    def run(batches):
        for batch, data, offsets in blocks(batches):
            lower = _LOWER[data]
            start, end, first = word_spans(_IS_WORD[data], offsets)
            words = SpanHasher(SpanHasher(lower)(start, end))
            count = np.diff(first)
            text_of = np.repeat(np.arange(len(count)), count)
            last = first[1:][text_of]
            texts, starts, sizes, marks, windows = [np.arange(len(count))], [count], [0 * count], [mix(count.astype(np.uint64))], []
            runs = [0 * count]
            for length in lengths or range(1, span + 1):
                gram = (length + 1) // 2
                if len(start) < length:
                    continue
                grams = words.every(gram)
                chosen = winnow(grams, length - gram + 1)
                fits = np.arange(len(chosen)) + length <= last[: len(chosen)]
                if lengths is None:
                    fits &= np.minimum(count, span)[text_of[: len(chosen)]] == length
                at = np.flatnonzero(fits)
                if not len(at):
                    continue
                picked = chosen[at]
                new = np.flatnonzero(np.concatenate([[True], (picked[1:] != picked[:-1]) | (at[1:] != at[:-1] + 1)]))
                head = at[new]
                texts.append(text_of[head])
                starts.append(head - first[text_of[head]])
                sizes.append(np.full(len(head), length))
                marks.append(mix(grams[picked[new]] + np.uint64(length)))
                windows.append(words.every(length)[at])
                runs.append(np.diff(np.append(new, len(at))))
            rows = pa.array(np.concatenate(texts))
            ends = np.concatenate([[0], np.cumsum(np.concatenate(runs))]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *windows]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(rows),
                    batch.column("id").take(rows),
                    pa.array(np.concatenate(starts).astype(np.int64)),
                    pa.array(np.concatenate(sizes).astype(np.int32)),
                    pa.array(np.concatenate(marks).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                names=["row", "id", "start", "length", "mark", "windows"],
            )

    return run


def _fingerprints(texts: DataFrame, id_col: str, text_col: str, span: int, lengths: list[int] | None) -> DataFrame:
    rows = numbered(texts, id=id_col, text=text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _fingerprint_rows(span, lengths), f"row {ROW}, id {kind}, start long, length int, mark long, windows array<long>"
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    span: int = SPAN,
) -> DataFrame:
    """One row for each document: ``row, <doc_id>, n_words, n_hit, item_ids``.

    ``n_hit`` counts the document's words inside any window of any item;
    ``item_ids`` lists the items those windows come from, as sorted strings.
    """
    items = staged(
        _fingerprints(benchmark, item_id, text, span, None)
        .where("length > 0")
        .select(F.col("id").cast("string").alias("item"), "length", "mark", F.explode("windows").alias("window"))
        .distinct(),
        "benchmark-windows",
    )
    # At most `span` different numbers.
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    marks = items.select("mark").distinct().withColumn("known", F.lit(True))
    found = staged(
        _fingerprints(documents, doc_id, text, span, lengths or [span])
        .join(marks, "mark", "left")
        .where("known or length = 0")
        .drop("known"),
        "shared-fingerprints",
    )
    windows = found.where("length > 0").select(
        "row", "length", "mark", F.posexplode("windows").alias("step", "window"), "start"
    )
    hits = windows.join(items.select("mark", "window").distinct(), ["mark", "window"], "left_semi").select(
        "row", "mark", "window", (F.col("start") + F.col("step")).alias("start"), "length"
    )
    earlier = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (
        hits.withColumn("from", F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
        .groupBy("row")
        .agg(F.sum(F.greatest(end - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    sources = (
        hits.select("row", "mark", "window")
        .distinct()
        .join(items.select("mark", "window", "item"), ["mark", "window"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    )
    return (
        found.where("length = 0")
        .select("row", F.col("id").alias(doc_id), F.col("start").alias("n_words"))
        .join(covered, "row", "left")
        .join(sources, "row", "left")
        .select(
            "row",
            doc_id,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def is_contaminated():
    """At least one word in twenty of a document lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
