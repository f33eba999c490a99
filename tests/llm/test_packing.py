"""Packed sequences are full, gapless and few."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ripple.llm.byte_pairs import vocabulary_file
from ripple.llm.packing import pack, packing_plan, token_pieces
from ripple.llm.pretokens import PieceMemo


def fewest(lengths, capacity):
    """Smallest number of sequences, by trying all placements."""
    best = len(lengths)

    def place(index, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if index == len(lengths):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= lengths[index]}.values():
            place(index + 1, rooms[:i] + [rooms[i] - lengths[index]] + rooms[i + 1:])
        place(index + 1, rooms + [capacity - lengths[index]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def sequences(counts, capacity):
    plan = packing_plan(counts, capacity)
    held = defaultdict(list)
    for length, places in plan.items():
        for rank in range(counts[length]):
            start, sequence, offset = places[np.searchsorted(places[:, 0], rank, "right") - 1]
            held[sequence + rank - start].append((offset, length))
    return held


def test_plans_are_valid_and_near_the_fewest():
    rng = random.Random(4)
    extra = 0
    for _ in range(150):
        lengths = [rng.randrange(1, 21) for _ in range(rng.randrange(1, 10))]
        held = sequences({n: lengths.count(n) for n in set(lengths)}, 20)
        assert sum(len(s) for s in held.values()) == len(lengths)
        for pieces in held.values():
            pieces.sort()
            assert [o for o, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist() and sum(n for _, n in pieces) <= 20
        extra += len(held) - fewest(lengths, 20)
    assert extra <= 2


def test_token_pieces_and_places(spark):
    tokenizer = vocabulary_file("byte_bpe_50k.tiktoken")
    library = Tokenizer.from_str(vocabulary_file("byte_bpe_50k.json").decode())  # the same vocabulary
    texts = [None, "", "a b c", "x y " * 3000, "word " * 2047, "word " * 2048, "a b c"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(token_pieces(docs, tokenizer), ["doc_id", "piece"]).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 2048 for r in own[1:]) and [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    assert all(sum(n for _, n in s) <= 2048 and sorted(s)[0][0] == 0 for s in held.values())
    assert pack(token_pieces(docs.limit(0), tokenizer), ["doc_id", "piece"]).count() == 0
    with pytest.raises(ValueError):
        pack(token_pieces(docs, tokenizer), ["doc_id"], capacity=10)


def test_memo_stays_small():
    memo = PieceMemo(lambda pieces: [p.encode() for p in pieces], 50)
    for n in range(200):
        text = f"same words {n} and{chr(97 + n % 26) * (n // 26 + 1)}"
        assert memo.ids(text) == text.encode()
        assert len(memo.known) <= 50 + 5


def test_texts_of_many_slices_keep_their_pieces(spark, monkeypatch):
    docs = spark.createDataFrame([(n, "word " * (n % 7)) for n in range(50)], "doc_id long, text string").coalesce(1)
    vocabulary = vocabulary_file("byte_bpe_50k.tiktoken")
    whole = sorted(token_pieces(docs, vocabulary, capacity=4).collect())
    monkeypatch.setattr("ripple.llm.packing.TEXTS", 3)
    assert {r["doc_id"] for r in whole} == set(range(50))
    assert sorted(token_pieces(docs, vocabulary, capacity=4).collect()) == whole
