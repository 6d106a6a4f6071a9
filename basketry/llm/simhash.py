"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

A fingerprint has 64 bits, each the majority among the hashes of the text's word
shingles.  To find fingerprints that differ in at most two bits without comparing
all of them, a fingerprint is cut into segments of 23, 23 and 18 bits.  The binary
Golay code covers the 23-bit words so that any two words within two bits of each
other lie within four bits of a common codeword; a word has six such codewords at
most.  Two differing bits leave one segment untouched at least, so each pair shares
one of these keys:

* the first segment, and a codeword near the second;
* the second segment, and a codeword near the first;
* the third segment, a half of the second, and a codeword near the first.

Fingerprints that share a key are compared.  Where many share one, comparing each
with each would take too long; there, every fingerprint is listed under the 64
fingerprints one bit away and under itself, and those listed together are linked.
Two fingerprints within two bits always meet in such a list, and no list is longer
than 65.

A text without words (null, empty, white space) has fingerprint zero, which links
like any other.  Repeated rows and equal texts share a fingerprint and a component.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketry.operators.graph import connected_components
from basketry.llm.tables import ROW, numbered
from basketry.session import staged

SHINGLE_WORDS = 3
SEED = 42
#: Above so many fingerprints under one key, they are linked through one-bit neighbours.
COMPARED_AT_MOST = 32
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``row, id, fingerprint`` (as a signed number) for each document."""

    def run(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), pa.array(prints.view(np.int64))], names=["row", "id", "fingerprint"])

    rows = numbered(documents, id=doc_id, text=text)
    return rows.mapInArrow(run, f"row {ROW}, id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the generator; codewords have 0."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GOLAY << bit - 11, rest)
    return rest


@lru_cache(maxsize=1)
def near_patterns() -> np.ndarray:
    """For each remainder, the differences of up to four bits that lead to a codeword; -1 fills up."""
    masks = np.array([sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(23), weight)])
    table, used = np.full((2048, 6), -1), np.zeros(2048, int)
    for mask, rest in zip(masks, syndrome(masks)):
        table[rest, used[rest]] = mask
        used[rest] += 1
    return table


def codewords_near(words: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each word, in six columns; -1 fills up."""
    patterns = near_patterns()[syndrome(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of signed fingerprints, and the place of the fingerprint each belongs to."""
    bits = prints.view(np.uint64)
    first = (bits & np.uint64(0x7FFFFF)).astype(np.int64)
    second = (bits >> np.uint64(23) & np.uint64(0x7FFFFF)).astype(np.int64)
    third = (bits >> np.uint64(46)).astype(np.int64)
    near_first, near_second = codewords_near(first), codewords_near(second)
    kinds = [
        (first, near_second),
        (second, near_first),
        (third << 12 | second & 0xFFF, near_first),
        (third << 12 | second >> 12, near_first),
    ]
    keys, owners = [], []
    for kind, (exact, near) in enumerate(kinds):
        row, column = np.nonzero(near >= 0)
        keys.append(kind << 60 | exact[row] << 12 | near[row, column])
        owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def near_links(prints: DataFrame) -> DataFrame:
    """``src, dst``: links that connect all distinct values of ``fingerprint`` within two bits of each other."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                values = batch.column(0).slice(at, 20_000).to_numpy()
                keys, owners = segment_keys(values)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[owners])], names=["key", "fingerprint"])

    keys = staged(prints.mapInArrow(run, "key long, fingerprint long"), "fingerprint-keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = staged(keys.join(staged(shared, "shared-keys"), "key"), "shared-fingerprints")
    few = shared.where(F.col("members") <= COMPARED_AT_MOST).select("key", "fingerprint")
    compared = (
        few.withColumnRenamed("fingerprint", "src")
        .join(few.withColumnRenamed("fingerprint", "dst"), "key")
        .where("src > dst and bit_count(src ^ dst) <= 2")
        .select("src", "dst")
    )
    one_away = F.explode(F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))"))
    listed = (
        shared.where(F.col("members") > COMPARED_AT_MOST)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", one_away.alias("point"))
        .groupBy("point")
        .agg(F.collect_list("fingerprint").alias("near"))
        .where("size(near) > 1")
        .select(F.explode("near").alias("src"), F.array_min("near").alias("dst"))
        .where("src != dst")
    )
    return compared.unionByName(listed).distinct()


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``row, id, fingerprint, component_id`` for each document.

    Documents whose fingerprints differ in two bits at most are linked;
    ``component_id`` is the smallest id that links lead to.
    """
    rows = staged(with_fingerprints(documents, doc_id, text, words), "fingerprints")
    prints = staged(rows.groupBy("fingerprint").agg(F.min("id").alias("low")), "distinct-fingerprints")
    parts = connected_components(near_links(prints.select("fingerprint")))
    members = prints.join(parts.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "low"
    )
    members = staged(members, "members")
    lowest = staged(members.groupBy("component").agg(F.min("low").alias("component_id")), "components")
    named = staged(members.join(lowest, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select("row", "id", "fingerprint", "component_id")
