"""Remove long passages that occur more than once in a corpus, by suffix sorting.

A passage repeats if a string of ``length`` bytes starts anywhere else too, in another
text or in the same one.  Every byte that such a string covers is removed.

Sorting all suffixes of a corpus would move it many times over.  Each string is filed under
a short gram of its own, the one with the smallest hash; equal strings agree on it.
Neighbouring strings under the same gram form a stretch of text, and only stretches whose
gram occurs elsewhere matter.  Stretches that are equal as a whole repeat; of these one
takes part in what follows.  The others are sorted in blocks of bounded size: those suffixes
that are smaller than their successors directly, the rest by scanning the buckets of
their first bytes.  Neighbours in that order that agree in ``length`` bytes repeat.

A very frequent gram may have more stretches than a block can hold.  They are cut into parts and
filed again under a longer gram, which all strings of a part share, and once more where that
is frequent too.  Parts that equal another one, and those that stand alone, need no sorting.

A null text is empty.  Texts shorter than ``length`` stay whole.  Repeated rows are copies
of each other, so both go.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import SpanHasher, blocks, mix, winnow
from basketry.llm.tables import ROW, numbered
from basketry.session import staged

LENGTH = 200
GRAM = 40
#: Bytes of text that are sorted together, about.
SORTED_AT_ONCE = 1 << 18
#: Different stretches of one gram that are sorted together; more are filed again under longer grams.
TOGETHER = 800
#: Parts into which a stretch is cut then.
PARTS = 4


def _stretch_rows(length: int, gram: int):
    """Arrow function: a row for each stretch; it begins at byte ``start``, holds ``strings`` strings, and their gram stands ``at`` a byte."""

    def run(batches):
        for batch, data, offsets in blocks(batches):
            if len(data) < length:
                continue
            bytes_of = SpanHasher(data)
            grams = bytes_of.every(gram)
            chosen = winnow(grams, length - gram + 1)
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[: len(chosen)]
            at = np.flatnonzero(np.arange(len(chosen)) + length <= offsets[text_of + 1])
            if not len(at):
                continue
            new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen[at]) != 0) | (np.diff(at) != 1)]))
            head, strings = at[new], np.diff(np.append(new, len(at)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(text_of[head])),
                    pa.array((head - offsets[text_of[head]]).astype(np.int32)),
                    pa.array(strings.astype(np.int32)),
                    pa.array((chosen[head] - offsets[text_of[head]]).astype(np.int32)),
                    pa.array(grams[chosen[head]].view(np.int64)),
                    pa.array(bytes_of(head, head + strings + length - 1).view(np.int64)),
                ],
                names=["row", "start", "strings", "at", "gram", "whole"],
            )

    return run


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (without byte 255), sorted by ``depth`` bytes at least."""
    size = len(text)
    padded = np.concatenate([text + np.uint8(1), np.zeros(depth, np.uint8)])
    change = np.flatnonzero(padded[:size] != padded[1 : size + 1])  # the last byte differs from the padding
    after = change[np.searchsorted(change, np.arange(size))] + 1  # where the first other byte follows
    smaller = padded[:size] < padded[after]
    direct = np.flatnonzero(smaller)
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct].view(f"S{depth}").ravel()
    direct = direct[np.argsort(keys)]
    induced = np.flatnonzero(~smaller)
    induced = induced[np.argsort(padded[induced], kind="stable")]
    first_direct = np.searchsorted(padded[direct], np.arange(257))
    first_induced = np.searchsorted(padded[induced], np.arange(257))
    order, place = np.empty(size, np.int64), np.full(size + 1, -1)
    for byte in range(256):
        # Of suffixes that begin with this byte, those that go on with a smaller one come first.
        # What follows their run of equal bytes lies in an earlier bucket, which is in order already.
        bucket = induced[first_induced[byte] : first_induced[byte + 1]]
        follows = after[bucket]
        bucket = bucket[np.lexsort((place[follows], follows - bucket))]
        bucket = np.concatenate([bucket, direct[first_direct[byte] : first_direct[byte + 1]]])
        begin = first_induced[byte] + first_direct[byte]
        order[begin : begin + len(bucket)] = bucket
        place[bucket] = np.arange(begin, begin + len(bucket))
    return order


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at ``starts`` (a mask over ``text``) occur twice."""
    order = suffix_order(text, length)
    order = order[starts[order]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    same = np.empty(len(order), bool)
    same[:1] = False
    for at in range(1, len(order), 1 << 16):
        part = slice(at, at + (1 << 16))
        same[part] = (windows[order[part]] == windows[order[at - 1 : at - 1 + len(order[part])]]).all(axis=1)
    repeated = np.zeros(len(text), bool)
    repeated[order] = same | np.append(same[1:], False)
    return repeated


def _sort_blocks(length: int):
    """Arrow function over stretches ordered by gram: the spans that repeat, sorted in blocks of whole grams."""
    schema = pa.schema([("row", pa.struct([("file", pa.int64()), ("place", pa.int64())])), ("start", pa.int32()), ("end", pa.int32())])

    def solve(rows: list[dict]):
        text = np.frombuffer(b"".join(r["piece"] for r in rows), np.uint8)
        begins = np.cumsum([0, *[len(r["piece"]) for r in rows]])
        starts = np.zeros(len(text), bool)
        for begin, r in zip(begins, rows):
            starts[begin : begin + r["strings"]] = True
        repeated = repeated_starts(text, starts, length)
        found = []
        for begin, r in zip(begins, rows):
            if r["copies"] == 1:
                edges = np.flatnonzero(np.diff(repeated[begin : begin + r["strings"]], prepend=False, append=False))
                found += [{"row": r["row"], "start": r["start"] + int(a), "end": r["start"] + int(b) - 1 + length} for a, b in zip(edges[::2], edges[1::2])]
        return pa.RecordBatch.from_pylist(found, schema)

    def run(batches):
        held, size, gram = [], 0, None
        for batch in batches:
            for r in batch.to_pylist():
                if r["gram"] != gram and size > SORTED_AT_ONCE:
                    yield solve(held)
                    held, size = [], 0
                gram = r["gram"]
                held.append(r)
                size += len(r["piece"])
        if held:
            yield solve(held)

    return run


def _cut_pieces(length: int):
    """Arrow function: the bytes of each wanted stretch."""

    def run(batches):
        for batch, data, offsets in blocks(batches):
            wanted = batch.column("wanted")
            count = np.asarray(pc.list_value_length(wanted))
            flat = pa.RecordBatch.from_struct_array(wanted.flatten())
            begin = np.repeat(offsets[:-1], count) + np.asarray(flat.column("start"))
            end = begin + np.asarray(flat.column("strings")) + length - 1
            pieces = pa.array([data[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())
            rows = batch.column("row").take(pa.array(np.repeat(np.arange(batch.num_rows), count)))
            yield pa.RecordBatch.from_arrays([rows, *flat.columns, pieces], names=["row", *flat.schema.names, "piece"])

    return run


def _refile(length: int, width: int):
    """Arrow function: cut stretches into parts whose strings hold a longer gram.

    A string is filed under its gram's distance from its begin.  ``width`` neighbouring distances
    make a part, and the bytes that all strings of the part share are its new gram.
    """

    def run(batches):
        for batch, data, offsets in blocks(batches, "piece"):
            start, strings, at = (np.asarray(batch.column(name)).astype(np.int64) for name in ("start", "strings", "at"))
            far = at - start
            lowest = (far - strings + 1) // width
            count = far // width - lowest + 1
            of = np.repeat(np.arange(len(far)), count)
            part = lowest[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            nearest, farthest = far[of] - part * width, far[of] - (part + 1) * width + 1
            begin, end = np.maximum(farthest, 0), np.minimum(nearest + 1, strings[of])
            bytes_of, base = SpanHasher(data), offsets[of]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(of)),
                    pa.array((start[of] + begin).astype(np.int32)),
                    pa.array((end - begin).astype(np.int32)),
                    pa.array(at[of].astype(np.int32)),
                    pa.array(mix(bytes_of(base + nearest, base + farthest + length) + part.astype(np.uint64)).view(np.int64)),
                    pa.array(bytes_of(base + begin, base + end - 1 + length).view(np.int64)),
                    pa.array([data[a:b].tobytes() for a, b in zip(base + begin, base + end - 1 + length)], pa.binary()),
                ],
                names=["row", "start", "strings", "at", "gram", "whole", "piece"],
            )

    return run


def _compared(stretches: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the stretches that are equal as a whole, and one of each kind of stretch whose gram has several kinds.

    The latter have ``copies`` of the same kind and ``kinds`` under their gram.
    """
    shared = staged(stretches.groupBy("gram").count().where("count > 1").select("gram"), "shared-grams")
    stretches = staged(stretches.join(shared, "gram"), "shared-stretches")
    first = F.min(F.struct(*[c for c in stretches.columns if c not in ("gram", "whole")])).alias("first")
    wholes = staged(stretches.groupBy("gram", "whole").agg(F.count("*").alias("copies"), first), "distinct-stretches")
    equal = stretches.join(wholes.where("copies > 1").select("gram", "whole"), ["gram", "whole"], "left_semi").select(
        "row", "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end")
    )
    differing = staged(wholes.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1"), "differing-grams")
    return equal, wholes.join(differing, "gram").select("gram", "copies", "kinds", "first.*")


def repeated_spans(rows: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``row, start, end``: byte spans that cover every repeated string in ``row, text``; they may overlap."""
    stretches = rows.select("row", "text").mapInArrow(
        _stretch_rows(length, gram), f"row {ROW}, start int, strings int, at int, gram long, whole long"
    )
    equal, differing = _compared(stretches, length)
    wanted = differing.select("row", F.struct("start", "strings", "at", "gram", "copies", "kinds").alias("stretch"))
    wanted = staged(wanted.groupBy("row").agg(F.collect_list("stretch").alias("wanted")), "wanted-stretches")
    pieces = staged(
        rows.select("row", "text")
        .join(wanted, "row")
        .mapInArrow(_cut_pieces(length), f"row {ROW}, start int, strings int, at int, gram long, copies long, kinds long, piece binary"),
        "pieces",
    )
    found, sortable, width = [equal], [], length - gram + 1
    while True:
        sortable.append(pieces.where(F.col("kinds") <= TOGETHER).select("row", "start", "strings", "gram", "copies", "piece"))
        crowded = pieces.where(F.col("kinds") > TOGETHER)
        if width == 1 or crowded.isEmpty():
            break
        width = -(-width // PARTS)
        parts = crowded.mapInArrow(
            _refile(length, width), f"row {ROW}, start int, strings int, at int, gram long, whole long, piece binary"
        )
        equal, differing = _compared(parts, length)
        found.append(equal)
        pieces = staged(differing, "longer-grams")
    tasks = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pieces = reduce(DataFrame.unionByName, sortable).repartition(tasks, "gram").sortWithinPartitions("gram")
    found.append(pieces.mapInArrow(_sort_blocks(length), f"row {ROW}, start int, end int"))
    return reduce(DataFrame.unionByName, found)


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``id, kept, n_bytes, n_removed, n_spans`` for each document.

    ``kept`` has the remaining bytes, which may begin or end inside a character.
    """
    rows = numbered(documents, id=doc_id, text=text)
    spans = repeated_spans(rows, length).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches):
        for batch, data, offsets in blocks(batches):
            kept, removed, runs = [], [], []
            for spans, a, b in zip(batch.column("spans"), offsets, offsets[1:]):
                edge = np.zeros(b - a + 1, np.int32)
                for span in spans.as_py() or []:
                    edge[span["start"]] += 1
                    edge[span["end"]] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                kept.append(data[a:b][~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=["id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return rows.join(staged(spans, "repeated-spans"), "row", "left").mapInArrow(
        cut, f"id {rows.schema['id'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    )
