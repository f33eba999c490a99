"""Secret spans against the patterns applied one by one, and secrets of forms the patterns miss.

All credentials here are made up for the tests.
"""

import random
import re
from itertools import product

import numpy as np

from ripple.llm import secrets
from ripple.llm.secrets import OUTSIDE, Tagger, code_runs, find_secrets, run_features, secret_spans, train

ASSIGN = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def made_up_texts(rng, n):
    words = ["the", "anon", "thing", "ereste", "né", "2024-11-05", "room42", "a.b7@mail1.example.com", "http://x.example/a1", "10:30"]
    for _ in range(n):
        text = rng.choices(words, k=rng.randrange(5, 60))
        digits = "".join(rng.choices("0123456789abcdef", k=rng.choice([4, 18, 30, 40])))
        secret = rng.choice([f"password={digits}", f'API_KEY : "{digits}"', f'token = "{digits}"', f"AKIA{''.join(rng.choices('ABCXYZ234567', k=16))}", digits, "AKIA12", "none"])
        text.insert(rng.randrange(len(text)), secret)
        yield " ".join(text)


def test_viterbi_finds_the_best_tags():
    rng = np.random.default_rng(3)
    tagger = Tagger(rng.normal(size=(20, 3)), rng.normal(size=(3, 3)))
    tagger.moves[OUTSIDE, 2] = -1e9
    rows = [rng.integers(0, 20, 4) for _ in range(5)]

    def score(tags):
        path = [OUTSIDE, *tags, OUTSIDE]
        return sum(tagger.moves[a, b] for a, b in zip(path, path[1:])) + sum(tagger.features[r, t].sum() for r, t in zip(rows, tags))

    assert tuple(tagger.tags(rows)) == max(product(range(3), repeat=5), key=score)


def test_texts_are_tagged_as_by_all_their_words():
    rng = np.random.default_rng(6)
    tagger = Tagger(np.zeros((1, 3)), np.array([[0.0, -1.0, -30.0], [0.3, -0.5, 1.5], [0.2, -1.0, 1.0]]))
    scores = rng.normal(size=(4000, 3)) * 3 - [0, 5, 5]
    tags, maybe = tagger.best_tags(scores, np.array([len(scores)])), tagger.possible(scores)
    assert tags.any() and not tags[~maybe].any() and not maybe.all()


def test_only_repeated_words_keep_their_weights(monkeypatch):
    monkeypatch.setattr(secrets, "_MEMO", 500)
    rng = np.random.default_rng(5)
    features, moves = rng.normal(size=(secrets.BUCKETS, 3)), rng.normal(size=(3, 3))
    tagger = Tagger(features, moves)
    for n in range(20):
        texts = [b"the cat and %d x%d the dog" % (n * 1000 + k, n * 1000 + k) for k in range(100)]
        for tags, expected in zip(tagger.text_tags(texts), Tagger(features, moves).text_tags(texts), strict=True):
            assert tags.tolist() == expected.tolist()
        assert len(tagger.rows) == len(tagger.weights) <= 500 + 206
    tagger.forget_rare()
    assert set(tagger.rows) == {b"^", b"$", b"the", b"cat", b"and", b"dog"}


def test_code_runs_are_whole_words():
    text = b"a b=1 c2\n3 plain x:y\t \xc3\xa9_"
    assert [[text[a:b] for a, b in run] for run in code_runs(text)] == [[b"b=1", b"c2", b"3"], [b"x:y", b"\xc3\xa9_"]]
    assert len(run_features(text, next(code_runs(text)))) == 3


def test_spans(spark):
    rng = random.Random(1)
    texts = [None, "", "é password=abcdef1", *made_up_texts(rng, 400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    tagger = train(docs)
    rows = {r.doc_id: r for r in find_secrets(docs, tagger).collect()}
    for i, text in enumerate(texts):
        got = [(s.start, s.end, s.kind) for s in rows[i].secrets if s.kind != "tagged"]
        expected = [(*m.span(), "assign") for m in re.finditer(ASSIGN, text or "") if len(m[2]) >= 6]
        expected += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        expected += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert sorted(got) == sorted(expected)
    assert rows[0].redacted is None and rows[2].redacted == "é [secret]"
    # a key of a form that no pattern knows, and ordinary text with digits
    assert [k for *_, k in secret_spans(b"and password 7f3a9c0b1d2e4f5a6b7c8d9 the", tagger)] == ["tagged"]
    assert secret_spans(b"in room42 at 10:30 on 2024-11-05 the", tagger) == []
    assert find_secrets(docs.limit(0), train(docs.limit(0))).count() == 0


def test_secrets_without_digits_are_found(spark):
    rng = random.Random(5)
    syllables = ["the", "an", "ing", "er", "on", "re", "ti", "ha", "st", "en"]
    lexicon = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(lexicon, k=80))) for i in range(1500)], "doc_id long, text string")
    tagger = train(docs)
    # made-up credentials
    for secret in (b"CorrectHorseBattery", b"correct-horse-battery-staple", b"xkqv wzjp bmtf qhdc", b"purple.monkey.dishwasher"):
        text = b"ering thean the password is " + secret + b" hater onsti then"
        assert [text[a:b] for a, b, _ in secret_spans(text, tagger)] == [secret]
    assert secret_spans(b"ering thean the password is hater onsti then ensting", tagger) == []
    plain = [" ".join(rng.choices(lexicon, k=80)).encode() for _ in range(300)]
    assert sum(len(secret_spans(t, tagger)) for t in plain) <= 3
