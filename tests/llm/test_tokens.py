"""Token ids, counts and packing against the tokenizer and plain rules."""

import gc
import os
import random
import weakref
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketsmith.llm.packing import pack_documents, pack_pieces, plan_packing, tokenize_pieces
from ticketsmith.llm.token_counts import TokenCounter, count_tokens
from ticketsmith.llm.vocabulary import TokenIds, load_tokenizer, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  a", "a \n b", "a\n \tb", "x   y  z ", "it's  we'll\r\n", "<|endoftext|>", "a\n <|endoftext|> b",
       "é日本語 ١٢٣ 12ab", "a  b", "naïve　   x", "word " * 3000, "k" * 5000, "\x00\x1c \x1f a \x85 b"]


@pytest.fixture(scope="module")
def source():
    with open(PATH, encoding="utf-8") as fh:
        return fh.read()


@pytest.fixture(scope="module")
def library(source):
    return load_tokenizer(source)


@pytest.fixture(scope="module")
def ids(source):
    return TokenIds(source)


@pytest.fixture(scope="module")
def counter(source, library):
    return TokenCounter(source, whole_tokens(library))


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list("ab'sZ9é,. \n\t \x1c\x85語")) | st.characters(codec="utf-8"), max_size=40))
def test_any_text_matches_the_library(library, ids, counter, text):
    wanted = library.encode(text, add_special_tokens=False).ids
    assert ids(text) == b"".join(i.to_bytes(4, "little") for i in wanted)
    assert counter(text) == len(wanted)


def test_encoders_leave_memory_with_their_task(source, library):
    gc.disable()
    try:
        for make in (lambda: TokenIds(source), lambda: TokenCounter(source, whole_tokens(library))):
            encoder = make()
            encoder("some words to remember")
            gone = weakref.ref(encoder)
            del encoder
            assert gone() is None
    finally:
        gc.enable()


def test_counts(spark, library):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in count_tokens(docs, PATH).collect()}
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 512)
    assert count_tokens(docs.limit(0), PATH).count() == 0


def check_places(pieces, capacity):
    """Every sequence is gapless from 0 and within the capacity."""
    sequences = {}
    for length, sequence, offset in pieces:
        sequences.setdefault(sequence, []).append((offset, length))
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(0, 40)))
def test_plan_places_each_piece_once(counts):
    plan, used = plan_packing(counts, 60)
    pieces = []
    for length, count in counts.items():
        own = sorted((p for p in plan if p.length == length), key=lambda p: p.first_rank)
        assert (own[0].first_rank if own else 0) == 0
        ends = [p.first_rank for p in own[1:]] + [count]
        for p, end in zip(own, ends):
            for k in range(end - p.first_rank):
                pieces.append((length, p.sequence + k // p.per_sequence, p.offset + k % p.per_sequence * length))
        large_in = [s for n, s, _ in pieces if 3 * n > 60]
        assert all(large_in.count(s) <= 2 for s in set(large_in))
    assert len(pieces) == sum(counts.values())
    assert check_places(pieces, 60) == used
    total = sum(n * c for n, c in counts.items())
    assert used <= 2 * total / 60 + 1


def test_documents_are_packed_whole(spark, library):
    rnd = random.Random(5)
    texts = ODD + ["lorem ipsum dolor " * rnd.randint(1, 400) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_documents(docs, PATH).collect()
    used = check_places([(r.length, r.sequence_id, r.offset) for r in rows], 2048)
    assert used <= 1.05 * sum(r.length for r in rows) / 2048 + 1
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 2048)))
        at = 0
        for r in own:
            part = ids[at:at + r.length]
            assert r.start == at and r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
            assert r.piece == 0 or r.length == 2048
            at += r.length
        assert at == len(ids)


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenize_pieces(docs, PATH).count() == 0
    assert pack_documents(docs, PATH).count() == 0


def test_equal_lengths_share_sequences(spark):
    rows = pack_pieces(spark.range(1000).selectExpr("id", "5L as length"), capacity=20).collect()
    assert check_places([(r.length, r.sequence_id, r.offset) for r in rows], 20) == 250
