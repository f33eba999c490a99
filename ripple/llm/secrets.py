"""Secrets in texts: three fixed patterns, and a conditional random field for secrets of other forms.

The field tags every word as the beginning of a secret, as inside one or as outside, from its shape, how unusual its
letter pairs are, the words beside it, telling words such as "password" shortly before it and the file it is in.
It learns from what the fixed patterns find and from made-up secrets of other forms, placed in stretches of the
texts. All but the telling words depends on single words, so the weights of a word are added up once and kept.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import add_columns, documents, map_batches, raw_texts, record_batch

KINDS = ["assign", "access", "hex", "tagged"]
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_CODE = re.compile(rb"[0-9=:_/+@]")
_BLANK, _WORD_END = re.compile(rb"[ \t-\r]"), re.compile(rb"[ \t-\r]|\Z")
_RUNS = [(re.compile(rb"[a-z]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0"), (re.compile(rb"(?:a0|0a|A0|0A|aA|Aa)+[aA0]?(?:[aA0]{2,})?"), b"x")]
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 18
TRAINING_TEXTS = 20_000
MADE_UP = 4_000
NEAR = 8
_TELLING = re.compile(rb"pass(?:w|phrase|code|e$)|pwd|secret|token|credential|kennwort|contrase|^(?:api[_-]?|access[_-]?)?key\b|^pin\b", re.I)
_EVEN = np.full((256, 256), 8.0)
_LEADS = ["password is", "password", "the passphrase is", "app password is", "secret is", "access key is", "pin", "token", "credentials are", "new password will be"]
_CLASSES = bytes.maketrans(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", b"a" * 26 + b"A" * 26 + b"0" * 10)
_MEMO, _TOGETHER = 1 << 17, 200_000
Span = tuple[int, int, str]


def pattern_spans(text: bytes) -> list[Span]:
    """Byte spans of the fixed patterns: assignments to telling names, access keys and long hex numbers."""
    found = []
    if b"=" in text or b":" in text:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def code_runs(text: bytes) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or code punctuation, as word spans."""
    run: list[tuple[int, int]] = []
    at = 0
    while found := _CODE.search(text, at):
        start = max((text.rfind(b, at, found.start()) for b in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")), default=-1)
        start = start + 1 if start >= 0 else at
        end = _WORD_END.search(text, found.end()).start()
        if run and text[run[-1][1]:start].strip():
            yield run
            run = []
        run.append((start, end))
        at = end
    if run:
        yield run


@lru_cache(1 << 16)
def shape(word: bytes) -> bytes:
    for runs, sign in _RUNS:
        word = runs.sub(sign, word)
    return word[:12]


def letter_pairs(texts: list[bytes]) -> np.ndarray:
    """Bits that each byte costs after each other byte, as counted in ``texts``."""
    every = np.frombuffer(b" ".join([b"", *(w for t in texts for w in t.split()), b""]), np.uint8).astype(np.int64)
    counts = np.bincount(every[:-1] * 256 + every[1:], minlength=1 << 16).reshape(256, 256) + 0.05
    return -np.log2(counts / counts.sum(axis=1, keepdims=True))


def _numbers(*names: bytes) -> list[int]:
    return [zlib.crc32(f) % BUCKETS for f in names]


@lru_cache(1 << 16)
def _form_features(form: bytes) -> list[int]:
    return _numbers(b"0:" + form, b"far:0:" + form, b"near:0:" + form, b"-1:" + form, b"+1:" + form)


@lru_cache(1 << 16)
def _size_features(size: int, odd: int, mix: int) -> list[int]:
    return _numbers(b"len:%d" % size, b"mix:%d:%d" % (mix, size), b"odd:%d:%d" % (odd, size), b"far:odd:%d" % odd, b"near:odd:%d" % odd, b"far:", b"near:", b"-odd:%d" % odd, b"+odd:%d" % odd)


def word_features(words: list[bytes], pairs: np.ndarray) -> list[np.ndarray]:
    """Hashed features that words give themselves, far from and near to a telling word, the word after and the one before."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.int64)
    costs = np.add.reduceat(pairs[codes[:-1], codes[1:]], np.cumsum(sizes + 1) - sizes - 1) / (sizes + 1)
    # bits per character of the word's own letter frequencies: random strings have many
    own, times = np.unique(np.repeat(np.arange(len(words)), sizes + 1) * 256 + codes[1:], return_counts=True)
    times, own = times[own % 256 != 32], own[own % 256 != 32] // 256
    mixing = np.log2(sizes) - np.bincount(own, times * np.log2(times), len(words)) / sizes
    rows = []
    for word, size, odd, mix in zip(words, np.minimum(12, sizes // 4).tolist(), np.minimum(12, costs.round()).astype(int).tolist(), (mixing * 2).round().astype(int).tolist()):
        form, lower = shape(word.translate(_CLASSES)), word.lower()
        name = (re.split(rb"[=:]", lower)[0] if b"=" in lower or b":" in lower else lower)[-12:]
        a, b, c, d = (zlib.crc32(sign + name) % BUCKETS for sign in (b"=", b"far:=", b"near:=", b"-w:"))
        rows.append((*_form_features(form), *_size_features(size, odd, mix), a, b, c, d if name == lower[-12:] else zlib.crc32(b"-w:" + lower[-12:]) % BUCKETS))
    # columns: five of the form, nine of the sizes, four of the name
    table = np.array(rows, np.int64)
    return [table[:, columns] for columns in ([0, 5, 6, 7, 14, 1, 8, 10, 15], [0, 5, 6, 7, 14, 2, 9, 11, 16], [3, 12, 17], [4, 13])]


def _file_feature(text: bytes) -> int:
    return _numbers(b"file:%d:%d" % (min(9, len(text).bit_length() // 2), text.count(b"=") > 2))[0]


def run_features(text: bytes, run: list[tuple[int, int]], pairs: np.ndarray = _EVEN) -> list[np.ndarray]:
    """Hashed features of each word of a run: its own, those of its neighbours and the file's."""
    before = text[max(0, run[0][0] - 400):run[0][0]].split()[-NEAR:] or [b"^"]
    after = text[run[-1][1]:run[-1][1] + 80].split()[:1] or [b"$"]
    words = [*before, *(text[a:b] for a, b in run), *after]
    named, telling = word_features(words, pairs), [bool(_TELLING.search(w)) for w in words]
    code = _file_feature(text)
    return [np.array([*named[any(telling[max(0, n - NEAR):n + 1])][n], *named[2][n - 1], *named[3][n + 1], code]) for n in range(len(before), len(words) - 1)]


@dataclass
class Tagger:
    """Weights of the field: of each feature for each tag, and of each pair of neighbouring tags."""

    features: np.ndarray
    moves: np.ndarray
    pairs: np.ndarray = field(default_factory=lambda: _EVEN)

    def __post_init__(self):
        self.rows: dict[bytes, int] = {}
        self.telling, self.met_again, self.weights = np.zeros(0, bool), np.zeros(0, bool), np.zeros((0, 4, 3))

    def forget_rare(self) -> None:
        """Keep the weights only of words that were met again since the last time; most words of a corpus occur once."""
        kept = np.flatnonzero(self.met_again)
        words = list(self.rows)
        self.rows = {words[n]: row for row, n in enumerate(kept.tolist())}
        self.telling, self.met_again, self.weights = self.telling[kept], np.zeros(len(kept), bool), self.weights[kept]

    def word_rows(self, words: list[bytes]) -> np.ndarray:
        """Places of the words' weights, which are added up for new words."""
        known = len(self.rows)
        new = list(set(words).difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            weights = np.stack([self.features[f].sum(axis=1) for f in word_features(new, self.pairs)], axis=1)
            self.weights = np.concatenate([self.weights, weights])
            self.telling = np.concatenate([self.telling, [_TELLING.search(w) is not None for w in new]])
            self.met_again = np.concatenate([self.met_again, np.zeros(len(new), bool)])
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        self.met_again[at[at < known]] = True
        return at

    def text_tags(self, texts: list[bytes]) -> list[np.ndarray]:
        """Best tags of all words of each text."""
        if len(self.rows) > _MEMO:
            self.forget_rare()
        split = [t.split() for t in texts]
        sizes = np.array([len(w) for w in split], np.int64)
        at = self.word_rows([w for words in split for w in (b"^", *words, b"$")])
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(text)) + 2 * text + 1
        first = (np.cumsum(sizes + 2) - sizes - 2)[text]
        told = np.cumsum(self.telling[at])
        near = told[place] > told[np.maximum(place - NEAR - 1, first)]
        scores = self.weights[at[place], near.astype(np.int64)] + self.weights[at[place - 1], 2] + self.weights[at[place + 1], 3]
        scores += self.features[np.array([_file_feature(t) for t in texts], np.int64)][text]
        tags = np.zeros(len(scores), np.int8)
        maybe = np.flatnonzero(self.possible(scores))
        if len(maybe):
            # words between two that are surely outside are tagged on their own
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(maybe) > 1) | (np.diff(text[maybe]) > 0)]))
            tags[maybe] = self.best_tags(scores[maybe], np.diff(starts, append=len(maybe)))
        return np.split(tags, np.cumsum(sizes)[:-1])

    def possible(self, scores: np.ndarray) -> np.ndarray:
        """Whether a word can be part of a secret at all: whether any stretch around it could outweigh being outside."""
        extra = max(0.0, float((self.moves - self.moves[OUTSIDE, OUTSIDE]).max()))
        gains = np.cumsum(scores[:, BEGIN:].max(axis=1) - scores[:, OUTSIDE] + extra)
        most = np.maximum.accumulate(gains[::-1])[::-1]
        least = np.minimum.accumulate(np.concatenate([[0.0], gains[:-1]]))
        return most - least > -extra - 1e-6

    def best_tags(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Best tags (Viterbi) of runs of such sizes, with outside on both sides; all runs advance together."""
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        steps = [(starts[:n] + t, n) for t, n in enumerate(np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0))))]
        best = np.tile([0.0, -np.inf, -np.inf], (len(sizes), 1))
        back, tags = np.zeros((len(scores), 3), np.int8), np.zeros(len(scores), np.int8)
        for at, n in steps:
            ways = best[:n, :, None] + self.moves
            back[at] = ways.argmax(axis=1)
            best[:n] = ways.max(axis=1) + scores[at]
        tag = (best + self.moves[:, OUTSIDE]).argmax(axis=1)
        for at, n in reversed(steps):
            tags[at] = tag[:n]
            tag[:n] = back[at, tag[:n]]
        return tags

    def tags(self, rows: list[np.ndarray]) -> list[int]:
        """Best tags of one run."""
        return self.best_tags(np.array([self.features[row].sum(axis=0) for row in rows]), np.array([len(rows)])).tolist()


def fit(runs: list[tuple[list[np.ndarray], list[int]]], rounds: int = 80, penalty: float = 1e-3) -> Tagger:
    """Maximum likelihood by gradient steps; all runs advance together, one position at a time."""
    tagger = Tagger(np.zeros((BUCKETS, 3)), np.array([[0.0, 0.0, -30.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]))
    if not runs:
        tagger.features[:, BEGIN:] = -1
        return tagger
    width = len(runs[0][0][0])
    longest = max(len(rows) for rows, _ in runs)
    x = np.zeros((len(runs), longest, width), np.int64)
    y = np.full((len(runs), longest + 1), OUTSIDE)
    there = np.zeros((len(runs), longest), bool)
    for n, (rows, tags) in enumerate(runs):
        x[n, :len(rows)], y[n, :len(rows)], there[n, :len(rows)] = rows, tags, True
    used, x = np.unique(x[there], return_inverse=True)
    x = x.reshape(-1, width)
    weights, speed, moves_speed = np.zeros((len(used), 3)), np.full((len(used), 3), 1e-6), np.full((3, 3), 1e-6)
    picked = np.eye(3)

    def add(a, axis):
        top = a.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis=axis))

    for _ in range(rounds):
        # positions after a run's end cost nothing and are forced outside
        scores = np.tile([0.0, -1e4, -1e4], (*there.shape, 1))
        scores[there] = weights[x].sum(axis=1)
        ahead, behind = np.zeros((2, len(runs), longest + 1, 3))
        ahead[:, 0] = scores[:, 0] + tagger.moves[OUTSIDE]
        for t in range(1, longest):
            ahead[:, t] = scores[:, t] + add(ahead[:, t - 1, :, None] + tagger.moves, 1)
        behind[:, longest - 1] = tagger.moves[:, OUTSIDE]
        for t in range(longest - 2, -1, -1):
            behind[:, t] = add(tagger.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = add(ahead[:, longest - 1] + tagger.moves[:, OUTSIDE], 1)
        error = np.exp(ahead[:, :longest] + behind[:, :longest] - total[:, None, None]) - picked[y[:, :longest]]
        slope = np.stack([np.bincount(x.ravel(), np.repeat(error[there][:, k], width), len(used)) for k in range(3)], axis=1) / len(runs)
        slope += penalty * weights
        pairs = np.zeros((3, 3))
        for t in range(longest - 1):
            live = there[:, t + 1]
            both = ahead[live, t, :, None] + tagger.moves + (scores[live, t + 1] + behind[live, t + 1])[:, None, :] - total[live, None, None]
            pairs += np.exp(both).sum(axis=0) - np.einsum("ni,nj->ij", picked[y[live, t]], picked[y[live, t + 1]])
        pairs = pairs / len(runs) + penalty * tagger.moves
        pairs[OUTSIDE, INSIDE] = 0
        speed += slope**2
        moves_speed += pairs**2
        weights -= 0.3 * slope / np.sqrt(speed)
        tagger.moves -= 0.3 * pairs / np.sqrt(moves_speed)
    tagger.features[used] = weights
    return tagger


def _known_tags(run: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """Tags that the fixed patterns give the words of a run."""
    tags, last = [], None
    for start, end in run:
        own = next((s for s in spans if s[0] < end and s[1] > start), None)
        tags.append(OUTSIDE if own is None else INSIDE if last is not None and last[0] <= own[0] < last[1] else BEGIN)
        last = own
    return tags


def made_up_secret(rng: random.Random, words: list[str]) -> tuple[str, bool]:
    """An invented secret of a form that no fixed pattern has, and whether it shows without a telling word."""
    small, large, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def drawn(letters: str, n: int) -> str:
        return "".join(rng.choices(letters, k=n))

    some = [w for w in words if w.isalpha()] or [drawn(small, 6)]
    phrase = rng.choices(some, k=rng.randrange(2, 5))
    return rng.choice([
        ("".join(w.capitalize() for w in phrase), False),
        (rng.choice("-._").join(w.lower() for w in phrase), False),
        (" ".join(drawn(small, 4) for _ in range(4)), False),
        (drawn(small + large, rng.randrange(8, 17)), False),
        (drawn(small + digits, rng.randrange(8, 24)), False),
        (drawn(small + large + digits + "!#$%&*", rng.randrange(8, 17)), False),
        (drawn(small + large + digits + "+/_-", rng.randrange(24, 65)), True),
        (drawn(small + large, rng.randrange(24, 49)), True),
        ("-".join(drawn(large + digits, 5) for _ in range(5)), True),
    ])


def made_up_examples(stretch: bytes, pairs: np.ndarray) -> Iterator[tuple[list[np.ndarray], list[int]]]:
    """Features and tags of a stretch of text with an invented secret, and with a telling word but no secret."""
    rng = random.Random(zlib.crc32(stretch))
    words = stretch.decode("utf-8", "replace").split()[1:9]
    secret, shows = made_up_secret(rng, words)
    lead = "" if shows and rng.random() < 0.5 else rng.choice(_LEADS)
    at = rng.randrange(len(words) + 1)
    for hidden in (secret, ""):
        ahead = " ".join([*words[:at], *lead.split(), ""]).encode()
        text = b" ".join([ahead + hidden.encode(), *(w.encode() for w in words[at:])])
        run = [m.span() for m in re.finditer(rb"[^ \t-\r]+", text)]
        if run:
            spans = pattern_spans(text) + ([(len(ahead), len(ahead) + len(hidden), "tagged")] if hidden else [])
            yield run_features(text, run, pairs), _known_tags(run, spans)


def train(docs: DataFrame, text: str = "text", key: str = "doc_id", texts: int = TRAINING_TEXTS) -> Tagger:
    """Learn from at most ``texts`` texts, chosen by a hash of the key: what the fixed patterns find, and invented secrets.

    Code-like words near a telling word that no pattern covers may be secrets, so they are not taken for ordinary ones.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, tags = [], []
            for raw in batch.column(0).to_pylist():
                spans = pattern_spans(raw)
                for run in code_runs(raw):
                    for at in range(0, len(run), 16):
                        part = run[at:at + 16]
                        known = _known_tags(part, spans)
                        if any(known) or not any(map(_TELLING.search, raw[max(0, part[0][0] - 80):part[-1][1]].split())):
                            rows.append(np.concatenate(run_features(raw, part, pairs)).tolist())
                            tags.append(known)
            yield record_batch(features=pa.array(rows, pa.list_(pa.int64())), tags=pa.array(tags, pa.list_(pa.int32())))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(0).to_pylist()
            yield record_batch(stretch=pa.array([t[(at := zlib.crc32(t) % max(1, len(t) - 200)):at + 200] for t in raw], pa.binary()))

    chosen = docs.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(texts)
    few = chosen.orderBy(F.xxhash64(key), key).limit(MADE_UP)
    sample, some = (docs.join(F.broadcast(keys), key).select(F.coalesce(text, F.lit("")).cast("binary")) for keys in (chosen, few))
    beside = sorted({r[0] for r in map_batches(some, stretches, "stretch binary").collect()})[:MADE_UP]
    pairs = letter_pairs(beside)
    found = map_batches(sample, runs, "features array<long>, tags array<int>").groupBy("features", "tags").count().orderBy(
        F.desc("count"), F.xxhash64("features", "tags")).limit(texts).toPandas()
    real = [(list(np.reshape(f, (len(t), -1))), list(t)) for f, t in zip(found["features"], found["tags"])]
    tagger = fit(real + [example for stretch in beside for example in made_up_examples(bytes(stretch), pairs)])
    return Tagger(tagger.features, tagger.moves, pairs)


def _with_tagged(text: bytes, tags: np.ndarray) -> list[Span]:
    """Byte spans of the fixed patterns, and of tagged secrets that touch none of them."""
    spans = pattern_spans(text)
    if not tags.any():
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    fixed = list(spans)
    start = end = None
    for (a, b), tag in [*zip((m.span() for m in re.finditer(rb"[^ \t-\r]+", text)), tags), ((0, 0), OUTSIDE)]:
        if tag == INSIDE and start is not None:
            end = b
            continue
        if start is not None and not any(s < end and e > start for s, e, _ in fixed):
            spans.append((start, end, "tagged"))
        start, end = (a, b) if tag == BEGIN else (None, None)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def all_spans(texts: list[bytes], tagger: Tagger) -> Iterator[list[Span]]:
    """Secrets of each text; some texts are tagged together, as many as have about ``_TOGETHER`` words."""
    held, size = [], 0
    for n, text in enumerate(texts, 1):
        held.append(text)
        size += len(text) // 6
        if size > _TOGETHER or n == len(texts):
            yield from map(_with_tagged, held, tagger.text_tags(held))
            held, size = [], 0


def secret_spans(text: bytes, tagger: Tagger) -> list[Span]:
    """Byte spans of the secrets of one text."""
    return next(all_spans([text], tagger))


_SPANS = "secrets array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` (kind, start, end in characters, end exclusive) and the text ``redacted``.

    Ordered by start and kind. Null texts have none and stay null. Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def scan(batch: pa.RecordBatch) -> dict:
        secrets, redacted = [], []
        texts = raw_texts(batch, text)
        for raw, spans in zip(texts, all_spans(texts, shared.value)):
            count = len if not spans or raw.isascii() else lambda b: len(b.decode("utf-8", "replace"))
            secrets.append([{"kind": kind, "start": count(raw[:a]), "end": count(raw[:b])} for a, b, kind in spans])
            kept, at = [], 0
            for a, b, _ in spans:
                if b > at:
                    kept += [raw[at:a], b"[secret]"] if a >= at else []
                    at = b
            redacted.append(b"".join([*kept, raw[at:]]))
        there = batch.column(text).is_valid().to_numpy(zero_copy_only=False)
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return {"secrets": pa.array(secrets, kinds), "redacted": pa.array(redacted, pa.binary(), mask=~there).cast(pa.string())}

    return add_columns(docs, scan, f"{_SPANS}, redacted string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, a digest of their spans, and all spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, train(docs)).select("doc_id", "secrets")
    fixed = F.filter("secrets", lambda s: s["kind"] != "tagged")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
