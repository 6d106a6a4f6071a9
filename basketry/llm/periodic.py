"""Find stretches of text that repeat the same words over and over, by way of a grammar.

A run is a stretch of consecutive words in which words one period apart are equal, as long as it can be.
It counts from ``COPIES`` periods and ``SHORTEST`` words on; its period is the smallest one.

Pairs of neighbouring words that a text holds more than once are replaced by new symbols, frequent pairs first,
and then pairs of symbols, until no pair comes again; what is left is paired up to one symbol for each text.
Every run crosses the middle of the smallest symbol that holds all of it.  So each symbol's middle is searched
once, and the runs found there are carried over to every place where the symbol stands.

A text in which no eight words come again has no run, and is left out of the grammar.  A null or empty text has
no words.  Each row is judged by itself, so rows may repeat, and a text may be of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import SpanHasher, blocks, mix, word_spans

SHORTEST = 24
COPIES = 3
#: Words that come again throughout a run of any period, except at its very end.
AGAIN = 8
#: Words that agree one period away from the middle of any run.
PROBE = 4
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def _agree(words: np.ndarray, at: int, other: int, stop: int) -> int:
    """How many words from ``at`` on equal those from ``other`` on, which end at ``stop``."""
    done, step = 0, 16
    while other + done < stop:
        size = min(step, stop - other - done)
        differ = words[at + done : at + done + size] != words[other + done : other + done + size]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + size, step * 4
    return done


class Text:
    """Words as numbers, which can be searched for runs around a place."""

    def __init__(self, words: np.ndarray):
        self.words, self.reverse = words, words[::-1]
        self.probes = SpanHasher(words).every(PROBE)

    def runs_across(self, low: int, middle: int, high: int) -> list[tuple[int, int, int]]:
        """``start, end, period`` of the runs within words ``low`` to ``high`` that hold the words on both sides of ``middle``.

        Of the larger half of a run, the words next to the middle come again one period away.
        """
        reach, size, found = (high - low) // COPIES, len(self.words), []
        after = self.probes[middle + 1 : max(middle, min(middle + reach, high - PROBE)) + 1] == self.probes[middle : middle + 1]
        ahead = np.flatnonzero(after) + 1
        back = middle - PROBE
        before = self.probes[max(low, back - reach) : max(low, back)] == self.probes[back : back + 1] if back > low else np.empty(0, bool)
        behind = len(before) - np.flatnonzero(before)
        periods = np.concatenate([ahead, behind])
        anchors = np.concatenate([np.full(len(ahead), middle), back - behind])
        order = np.argsort(periods, kind="stable")
        periods, anchors = periods[order], anchors[order]
        while len(periods):
            period, anchor = int(periods[0]), int(anchors[0])
            periods, anchors = periods[1:], anchors[1:]
            end = anchor + period + _agree(self.words, anchor, anchor + period, high)
            start = anchor - _agree(self.reverse, size - anchor - period, size - anchor, size - low)
            if end - start >= max(SHORTEST, COPIES * period):
                found.append((start, end, period))
                # A stretch that repeats with this period does so with each multiple of it.
                new = (periods % period != 0) | (anchors < start) | (anchors + periods > end)
                periods, anchors = periods[new], anchors[new]
        return found


def _pairs_to_replace(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that come again and are more frequent than their neighbours, and the number of each one's kind."""
    kinds, kind, times = np.unique(symbols[:-1] * (symbols.max(initial=0) + 1) + symbols[1:], return_inverse=True, return_counts=True)
    rank = np.empty(len(kinds), np.int64)
    rank[np.lexsort((mix(kinds.astype(np.uint64)), times))] = np.arange(len(kinds))
    rank[times < 2] = -1
    weight = rank[kind]
    # Pairs of the same symbol overlap: of such a series every other one is replaced.
    head = np.flatnonzero(np.diff(weight, prepend=-2))
    value = np.concatenate([[-1], weight[head], [-1]])
    best = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
    series = np.repeat(np.arange(len(head)), np.diff(np.append(head, len(weight))))
    chosen = np.flatnonzero(best[series] & ((np.arange(len(weight)) - head[series]) % 2 == 0)) if len(head) else head
    return chosen, kind[chosen]


def _neighbours(begins: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Every other symbol that has a right neighbour in the same text."""
    text = np.searchsorted(first, begins, "right")
    head = np.searchsorted(text, text)
    at = np.arange(len(text))
    return np.flatnonzero(((at - head) % 2 == 0) & (np.append(text[1:], -1) == text))


def find_runs(words: np.ndarray, first: np.ndarray, again: np.ndarray) -> np.ndarray:
    """``start, end, period`` of all runs, ordered by start and period.

    ``words`` holds the texts' words end to end as numbers that no two texts share, ``first`` the place of
    each text's first one.  ``again`` marks where ``AGAIN`` words begin that the text has elsewhere too.
    """
    text, found = Text(words), []
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int64)
    begins = np.arange(len(words) + 1)
    again = np.concatenate([np.zeros(AGAIN, bool), again, np.zeros(AGAIN, bool)])
    near = again[AGAIN - 1 : -1] | again[:-AGAIN]  # just before a place, or so far before it that the run ends soon after
    repeating = True
    while True:
        chosen, kind = _pairs_to_replace(symbols) if repeating else (np.empty(0, np.int64),) * 2
        if not len(chosen):
            repeating = False
            chosen = _neighbours(begins[:-1], first)
            kind = np.arange(len(chosen))
            if not len(chosen):
                break
        low, middle, high = begins[chosen], begins[chosen + 1], begins[chosen + 2]
        worth = np.flatnonzero((high - low >= SHORTEST) & near[middle])
        worth = worth[np.argsort(kind[worth], kind="stable")]
        for places in np.split(worth, np.flatnonzero(np.diff(kind[worth])) + 1) if len(worth) else []:
            one = places[0]
            for start, end, period in text.runs_across(int(low[one]), int(middle[one]), int(high[one])):
                shift = low[places] - low[one]
                found.append(np.stack([start + shift, end + shift, np.full(len(shift), period)], axis=1))
        symbols[chosen] = symbols.max() + 1 + kind
        symbols, begins = np.delete(symbols, chosen + 1), np.delete(begins, chosen + 1)
    return _maximal(np.concatenate(found)) if found else np.empty((0, 3), np.int64)


def _maximal(runs: np.ndarray) -> np.ndarray:
    """Runs that are no part of another one of their period, each stretch with its smallest period."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Shifting the ends by period lets one running maximum serve all periods.
    shift = np.cumsum(np.diff(runs[:, 2], prepend=runs[0, 2]) != 0) * (runs[:, 1].max() + 1)
    reached = np.maximum.accumulate(runs[:, 1] + shift)
    runs = runs[np.concatenate([[True], (runs[:, 1] + shift)[1:] > reached[:-1]])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The runs of all texts of a block, as places among all its words."""
    if len(starts) < SHORTEST:
        return np.empty((0, 3), np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = mix(SpanHasher(data)(starts, ends) + mix(text.astype(np.uint64)))
    _, kind, times = np.unique(SpanHasher(words).every(AGAIN), return_inverse=True, return_counts=True)
    again = np.zeros(len(words), bool)
    again[: len(kind)] = times[kind] > 1
    wanted = np.bincount(text[again], minlength=len(first) - 1) > SHORTEST - AGAIN
    if not wanted.any():
        return np.empty((0, 3), np.int64)
    held = np.flatnonzero(wanted[text])
    size = np.diff(first)[wanted]
    runs = find_runs(words[held], np.cumsum(size) - size, again[held])
    runs[:, 1] = held[runs[:, 1] - 1] + 1
    runs[:, 0] = held[runs[:, 0]]
    return runs


def _search(batches):
    """Arrow function: the runs of each text, and the text with one period left of each run."""
    for batch, data, offsets in blocks(batches):
        starts, ends, first = word_spans(~_BLANK[data], offsets)
        runs = _runs_of_block(data, starts, ends, first)
        edges = np.zeros(len(starts) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
        # Each kept word is followed by one space, but for the last of its text.
        text = np.searchsorted(first, kept, "right")
        spaced = np.append(text[1:], -1) == text
        marks = np.zeros(len(data) + 2, np.int8)
        np.add.at(marks, starts[kept], 1)
        np.add.at(marks, ends[kept] + spaced, -1)
        mask = np.cumsum(marks, dtype=np.int8)[: len(data)] > 0
        data = data.copy()
        data[ends[kept[spaced]]] = 32
        places = np.concatenate([[0], np.cumsum(mask)])[offsets]
        collapsed = pa.Array.from_buffers(
            pa.large_string(), batch.num_rows, [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[mask].tobytes())]
        )
        of = np.searchsorted(first, runs[:, 0], "right") - 1
        rows = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - first[of]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"]
        )
        counts = np.bincount(of, minlength=batch.num_rows)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(first)), lists, collapsed.cast(pa.string())], names=["id", "n_words", "runs", "collapsed"]
        )


def collapse_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, runs, collapsed`` for each document.

    ``runs`` lists ``start, length, period`` in words.  ``collapsed`` has the words that no run holds after its first
    period, with one space between them.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        _search,
        f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string",
    )
