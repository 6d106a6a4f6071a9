"""Byte-level BPE encoding and decoding, equal to applying the merges by rank.

The merges are compiled into a finite-state transducer that reads a piece byte by
byte.  Its state holds every way in which the bytes read so far may still be cut:
the bytes since the last cut (a node in the trie of tokens), and the token before it.
Each prefix has one valid cut, because a sequence of tokens is the encoding of its
bytes exactly if each neighbouring pair is.  A token is emitted as soon as all the
ways agree on it, which takes no more bytes than the longest token has.  States are
built when text first leads to them.

A null text is empty and has no tokens.  Texts may have any length; decoding reads
the ids in blocks and carries unfinished UTF-8 sequences over to the next.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Where a text is cut before any merge: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DECODED_AT_ONCE = 4096
ROWS_AT_ONCE = 256
NEVER = float("inf")
#: Bits of a node, and of a token, in a packed way.
PART_BITS = 24
PART = (1 << PART_BITS) - 1
#: A packed way without its queue; the empty queue is number 0.
UNQUEUED = (1 << 2 * PART_BITS) - 1


@cache
def _split_plain():
    """``SPLIT`` for texts without characters beyond U+FFFF, in half the time: its classes are written out as ranges."""
    plain = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def members(kind: str) -> str:
        return "".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in regex.finditer(f"{kind}+", plain))

    letters, numbers, spaces = map(members, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    ).findall


_split_any = regex.compile(SPLIT).findall
_beyond = re.compile("[\U00010000-\U0010ffff]").search


def split(text: str) -> list[str]:
    """The pieces that ``SPLIT`` cuts a text into."""
    return _split_any(text) if _beyond(text) else _split_plain()(text)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks file at ``path``: a base64 token and its rank on each line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Pieces(dict[str, bytes]):
    """The ids of pieces seen lately, as the bytes of an array; a piece that is missing is encoded when it is looked up."""

    def __init__(self, encoder: Transducer):
        super().__init__()
        self.encoder, self.older = encoder, {}

    def __missing__(self, piece: str) -> bytes:
        encoder = self.encoder
        if len(encoder.states) > encoder.max_states:
            encoder.forget()
        if len(self) * 2 > encoder.max_pieces:
            self.older = dict(self)
            self.clear()
        found = self[piece] = self.older.get(piece) or encoder.encode_piece(piece.encode())
        return found


class Transducer:
    """Encodes pieces; keeps ``max_states`` states and ``max_pieces`` results at most."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 300_000, max_pieces: int = 150_000):
        self.ranks, self.max_states, self.max_pieces = ranks, max_states, max_pieces
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.trie: list[dict[int, int]] = [{}]
        self.ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.trie[node]:
                    self.trie[node][byte] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][byte]
            self.ends[node] = rank
        self.pieces = Pieces(self)
        self.edges: dict[int, dict[bytes, list[tuple[bytes, float]]]] = {0: {}, -1: {}}
        self.forget()

    def forget(self) -> None:
        self.pairs: dict[int, bool] = {}
        #: Tokens that wait to be emitted, and where each such sequence stands in the list.
        self.queues: list[tuple[int, ...]] = [()]
        self.places = {(): 0}
        #: The ways of each state, each packed into one number: its node, the token before it and its queue.
        self.states: list[tuple[int, ...]] = [(0,)]
        self.numbers = {(0,): 0}
        #: By state and byte, as ``state << 8 | byte``: the next state, shifted too, or its complement if the step emits tokens.
        self.steps: dict[int, int] = {}
        #: The ids that a step emits, as the bytes of an array.
        self.emitted: dict[int, bytes] = {}

    def merged(self, piece: bytes, until: int = 1) -> list[bytes]:
        """Merge the neighbours of lowest rank until so many parts are left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > until:
            _, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at the left (0) or right (-1) end of a token while it is
        merged, smallest first, each with the rank of the merge that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known = [(token, NEVER)]
            if len(token) > 1:
                inner = self.edge(self.merged(token, 2)[side], side)
                known = [*inner[:-1], (inner[-1][0], self.ranks[token]), *known]
            self.edges[side][token] = known
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens next to each other are the encoding of their bytes.

        They are not if a merge across the border comes before the merges that use
        up the parts there; of equal merges the leftmost comes first.
        """
        a, b, i, j = self.edge(self.tokens[left], -1), self.edge(self.tokens[right], 0), 0, 0
        while True:
            (a_part, a_ends), (b_part, b_ends) = a[i], b[j]
            across = self.ranks.get(a_part + b_part, NEVER)
            if across < a_ends and across <= b_ends:
                return False
            if a_ends <= b_ends:
                i += 1
                if i == len(a):
                    return True
            else:
                j += 1

    def place(self, waiting: tuple[int, ...]) -> int:
        """Where a queue stands in the list, as the upper part of a packed way."""
        place = self.places.setdefault(waiting, len(self.queues))
        if place == len(self.queues):
            self.queues.append(waiting)
        return place << 2 * PART_BITS

    def step(self, taken: int) -> int:
        """Find the state after a state and byte, and the tokens that are certain by then."""
        state, byte = taken >> 8, taken & 255
        trie, ends, pairs, queues, ways, cut = self.trie, self.ends, self.pairs, self.queues, [], None
        for way in self.states[state]:
            node = trie[way & PART].get(byte)
            if node is None:
                continue
            if cut is None and node in ends:
                token, last = ends[node], (way >> PART_BITS & PART) - 1
                apart = last < 0 or pairs.get(last << PART_BITS | token)
                if apart is None:
                    apart = pairs[last << PART_BITS | token] = self.stay_apart(last, token)
                if apart:
                    cut, waiting = token + 1 << PART_BITS, (*queues[way >> 2 * PART_BITS], token)
            if trie[node]:
                ways.append(way & ~PART | node)
        sure = ()
        if not ways or min(ways) > UNQUEUED:
            queued = [queues[way >> 2 * PART_BITS] for way in ways]
            sure = os.path.commonprefix([*queued, waiting])
            if sure:
                ways = [self.place(queue[len(sure) :]) | way & UNQUEUED for queue, way in zip(queued, ways)]
                waiting = waiting[len(sure) :]
        after = (*ways, self.place(waiting) | cut)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        number <<= 8
        if sure:
            self.emitted[taken] = array("i", sure).tobytes()
            number = ~number
        self.steps[taken] = number
        return number

    def encode_piece(self, piece: bytes) -> bytes:
        """The ids of a piece, as the bytes of an array."""
        if piece in self.ranks:
            return array("i", [self.ranks[piece]]).tobytes()
        state, ids, steps, emitted = 0, b"", self.steps, self.emitted
        for byte in piece:
            taken = state | byte
            try:
                state = steps[taken]
            except KeyError:
                state = self.step(taken)
            if state < 0:
                ids += emitted[taken]
                state = ~state
        return ids + array("i", self.queues[self.states[state >> 8][-1] >> 2 * PART_BITS]).tobytes()

    def encode(self, text: str) -> array:
        return array("i", b"".join(map(self.pieces.__getitem__, split(text))))


_BUILT: list[Transducer] = []


def transducer(ranks: dict[bytes, int]) -> Transducer:
    """One transducer for each Python worker, so that tasks go on with the states of earlier ones."""
    if not _BUILT or _BUILT[0].ranks is not ranks:
        _BUILT[:] = [Transducer(ranks)]
    return _BUILT[0]


def _token_lists(texts: pa.Array, ranks: dict[bytes, int]) -> pa.Array:
    encoder, ids, ends = transducer(ranks), array("i"), [0]
    for text in texts:
        ids.extend(encoder.encode(text.as_py() or ""))
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def _decoded(lists: pa.Array, tokens: dict[int, bytes]) -> pa.Array:
    def text(numbers: np.ndarray) -> str:
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        chunks = (numbers[at : at + DECODED_AT_ONCE].tolist() for at in range(0, len(numbers), DECODED_AT_ONCE))
        return "".join(reader.decode(b"".join(map(tokens.__getitem__, c))) for c in chunks) + reader.decode(b"", True)

    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pa.array(map(text, np.split(lists.flatten().to_numpy(), np.cumsum(size)[:-1])), pa.string())


def _with_columns(documents: DataFrame, ranks: dict[bytes, int], added: dict[str, T.DataType], make) -> DataFrame:
    """Add columns that ``make(batch, ranks, tokens)`` returns, in the place of any of the same names."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary has a fixed size
    kept = [f for f in documents.schema if f.name not in added]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])

    def run(batches):
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = [part.column(f.name) for f in kept] + make(part, shared.value, tokens)
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(run, schema)


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of each whole text in column ``into``."""
    make = lambda batch, ranks, _: [_token_lists(batch.column(text), ranks)]
    return _with_columns(documents, ranks, {into: T.ArrayType(T.IntegerType())}, make)


def decode(documents: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``documents`` with the text that the token ids stand for in column ``into``.

    Bytes that are no valid UTF-8, as where ids are missing, become U+FFFD; null ids give an empty text.
    """
    return _with_columns(documents, ranks, {into: T.StringType()}, lambda batch, _, tokens: [_decoded(batch.column(ids), tokens)])


def round_trip(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` and what they decode to in ``decoded``, in one pass over the texts."""

    def make(batch, ranks, tokens):
        lists = _token_lists(batch.column(text), ranks)
        return [lists, _decoded(lists, tokens)]

    return _with_columns(documents, ranks, {"token_ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType()}, make)
