import random

import pytest
import regex
import tiktoken

from basketry.llm import byte_bpe

ODD = [None, "", " ", "a", "  \n\t x", "don't WE'LL", "é" * 300, "日本語テキスト 123456 ½", "a" * 5000, "🙂🙃‍🙂", "\x00\x01<|endoftext|>", "=" * 777]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def some_texts(count):
    draw = random.Random(4)
    parts = ["th", "er", "on", "tion", "é", "ß", "0", "42", " ", "  ", "\n", "'s", "!!", "{", "the", "UR", "ñ", "語", "́"]
    return ODD + ["".join(draw.choice(parts) for _ in range(draw.randrange(200))) for _ in range(count)]


def test_same_ids_as_merging_by_rank(ranks):
    told = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    transducer = byte_bpe.Transducer(ranks, max_states=3000)
    for text in some_texts(1500):
        assert list(transducer.encode(text or "")) == told.encode_ordinary(text or "")


def test_every_character_is_cut_alike_in_plain_and_other_texts():
    cut = regex.compile(byte_bpe.SPLIT).findall
    plain = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    for text in ["".join(plain), "a ".join(plain), " 1".join(plain), "  ".join(plain), " !".join(plain)]:
        assert byte_bpe.split(text) == cut(text)
    for text in ["𝒳𝒴 𝟙𝟚 🙂  x", "we'll 𐐀b"]:
        assert byte_bpe.split(text) == cut(text)


def test_round_trip(spark, ranks):
    texts = some_texts(60) + ["x é " * 40000]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    got = byte_bpe.decode(byte_bpe.encode(frame, ranks), ranks).collect()
    assert {r["doc_id"]: r["decoded"] for r in got} == {i: t or "" for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["decoded"] for r in byte_bpe.round_trip(frame, ranks).collect()} == {r["doc_id"]: r["decoded"] for r in got}
    assert byte_bpe.encode(frame.limit(0), ranks).count() == 0


def test_ids_cut_inside_a_character(spark, ranks):
    ids = [ranks[b"a"], ranks[b"\xc3"]]
    frame = spark.createDataFrame([(ids,), (None,)], "token_ids array<int>")
    assert [r["decoded"] for r in byte_bpe.decode(frame, ranks).collect()] == ["a�", ""]


def test_pieces_are_encoded_once_until_forgotten(ranks):
    transducer = byte_bpe.Transducer(ranks, max_pieces=8)
    encoded, encode_piece = [], transducer.encode_piece
    transducer.encode_piece = lambda piece: encoded.append(piece) or encode_piece(piece)
    text = " zyxwv" * 50
    expected = transducer.encode(text)
    assert encoded == [b" zyxwv"]
    words = "".join(f" {a}{b}qx" for a in "abcdef" for b in "ghijkl")
    assert transducer.encode(words) == byte_bpe.Transducer(ranks).encode(words)
    assert len(transducer.pieces) + len(transducer.pieces.older) <= 10
    assert transducer.encode(text) == expected and encoded.count(b" zyxwv") == 2
