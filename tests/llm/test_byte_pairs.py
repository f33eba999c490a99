"""Token ids and decoding against the tiktoken library."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ripple.llm.byte_pairs import Codec, encode_texts, read_ranks, vocabulary_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
RANKS = {name: read_ranks(vocabulary_file(name)) for name in FILES}
CODECS = {name: Codec(ranks) for name, ranks in RANKS.items()}
LIBRARY = {name: tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}) for name, ranks in RANKS.items()}


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80) | st.text(alphabet="abeintrhs '\n\t \x1c\x85é0123", max_size=200))
def test_ids_equal_the_librarys(name, text):
    ids = CODECS[name].encode(text).tolist()
    assert ids == LIBRARY[name].encode_ordinary(text)
    assert "".join(CODECS[name].decode([[i] for i in ids])) == text


@pytest.mark.parametrize("name", FILES)
def test_random_joined_tokens(name):
    rng = random.Random(2)
    tokens = [t.decode() for t in RANKS[name] if t.isalpha() and t.isascii()]
    for _ in range(2000):
        text = "".join(rng.choices(tokens, k=rng.randrange(1, 9)))
        assert CODECS[name].encode(text).tolist() == LIBRARY[name].encode_ordinary(text)


def test_rows_with_odd_texts(spark):
    texts = [None, "", "a" * 5000, "日本語 <|endoftext|>", "\n\n  x"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in encode_texts(docs, vocabulary_file(FILES[0])).collect()}
    for i, text in enumerate(texts):
        assert rows[i].decoded == (text or "") and rows[i].ids == LIBRARY[FILES[0]].encode_ordinary(text or "")
    assert encode_texts(docs.limit(0), vocabulary_file(FILES[0])).count() == 0


def test_words_met_once_leave_no_transitions():
    codec = Codec(RANKS[FILES[0]])
    transducer = codec.memo.encode.__closure__[0].cell_contents
    # made-up words without a common start
    words = [chr(ord("a") + i) + "qzxwvkj" for i in range(26)]
    for word in words:
        assert codec.encode(word).tolist() == LIBRARY[FILES[0]].encode_ordinary(word)
    assert transducer.made == 0
