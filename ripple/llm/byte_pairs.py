"""Byte-level BPE encoding by a finite-state transducer, and incremental decoding.

An encoding is the one split of a text in which every two neighbouring tokens, joined and merged
again, come out as the same two tokens. The transducer reads a byte at a time. Its state is the last
token it emitted and the bytes since, with the token that ends at each of them; tokens leave as soon as
every continuation agrees on them, which is at most one token length later. States and
transitions are made when they are first needed and kept.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import add_columns, documents, raw_texts
from ripple.llm.pretokens import PieceMemo

# a worker's memory for transitions: at most about 200 MB
KEPT_TRANSITIONS = 250_000
# and for pairs of tokens already compared: about 40 MB
KEPT_PAIRS = 1 << 17
SHORT_END = 24


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their merge ranks, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Merges:
    """Which tokens stay apart side by side, told from how each token is merged from two others.

    ``parts`` holds, for every token that merging its own bytes ends in, its rank and its two halves; single
    bytes come before all merges and have none.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.parts: dict[bytes, tuple[int, bytes, bytes]] = {token: (-1, b"", b"") for token in ranks if len(token) == 1}
        for token in sorted(ranks, key=ranks.__getitem__):
            for cut in range(1, len(token)):
                left, right = token[:cut], token[cut:]
                if left in self.parts and right in self.parts and self.apart(left, right, ranks[token]):
                    self.parts[token] = ranks[token], left, right
                    break

    def apart(self, left: bytes, right: bytes, before: float = float("inf")) -> bool:
        """Whether no merge of a rank lower than ``before`` joins bytes of two neighbouring tokens.

        Walks back through the merges that made both tokens, latest first. At each point, the two tokens
        that meet at the border would have merged if their own rank came before the next merge of either.
        """
        rank, parts = self.ranks.get, self.parts
        made_left, _, inner_left = parts[left]
        made_right, inner_right, _ = parts[right]
        while rank(left + right, before) >= before:
            if made_left > made_right:
                before, left = made_left, inner_left
                made_left, _, inner_left = parts[left]
            elif made_right >= 0:
                # of equal ranks the leftmost merge comes first, and the border lies left of this one
                before, right = made_right + 1, inner_right
                made_right, inner_right, _ = parts[right]
            else:
                return True
        return False


class State(dict):
    """The last token emitted, the bytes since, and the start of the token ending after each of them.

    As a dictionary it holds the transitions made so far: a byte's next state and the tokens emitted.
    """

    __slots__ = ("held", "last", "starts")

    def __init__(self, last: bytes = b"", held: bytes = b"", starts: Sequence[int] = ()):
        self.last, self.held, self.starts = last, held, starts

    def tokens(self, end: int) -> list[bytes]:
        """The tokens of the open bytes up to a boundary."""
        found = []
        while end:
            start = self.starts[end - 1]
            found.append(self.held[start:end])
            end = start
        return found[::-1]


class Transducer:
    """Maps bytes to tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, merges = ranks, Merges(ranks)
        self.parts, self.apart = merges.parts, lru_cache(KEPT_PAIRS)(merges.apart)
        self.longer = {token[:n] for token in ranks for n in range(1, len(token))}
        self.longest = max(map(len, ranks), default=1)
        self.start, self.made = State(), 0
        self.states: dict[tuple[bytes, bytes], State] = {}

    def token_start(self, last: bytes, held: bytes, starts: Sequence[int], end: int) -> int:
        """Where the token that ends at ``end`` starts: the longest that stays apart from the one before it."""
        parts, apart = self.parts, self.apart
        for start in range(end - self.longest if end > self.longest else 0, end):
            token = held[start:end]
            if token in parts:
                before = held[starts[start - 1]:start] if start else last
                if not before or apart(before, token):
                    return start
        raise ValueError(f"the vocabulary has no token for the byte {held[end - 1]}")

    def step(self, state: State, byte: int) -> tuple[State, list[bytes]]:
        last, held = state.last, state.held + bytes((byte,))
        reached = State(last, held, (*state.starts, self.token_start(last, held, state.starts, len(held))))
        tokens = []
        cut = 0 if held in self.longer else self._settled(reached)
        if cut:
            tokens = reached.tokens(cut)
            reached = State(tokens[-1], held[cut:], tuple(s - cut for s in reached.starts[cut:]))
        if self.made > KEPT_TRANSITIONS:
            self.states.clear()
            self.start.clear()
            self.made = 0
        self.made += 1
        state[byte] = found = self.states.setdefault((reached.last, reached.held), reached), tokens
        return found

    def _settled(self, state: State) -> int:
        """The last boundary that every continuation keeps: where the ways to all boundaries still in play part."""
        held, starts = state.held, state.starts
        cut = len(held)
        for other in range(1, len(held)):
            if held[other:] in self.longer:
                while other != cut:
                    if other > cut:
                        other = starts[other - 1]
                    else:
                        cut = starts[cut - 1]
                if not cut:
                    break
        return cut

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        state, out, size = self.start, [], len(piece)
        for at, byte in enumerate(piece):
            move = state.get(byte)
            if move:
                state, tokens = move
            elif move is None and size - at <= SHORT_END:
                # most ends of pieces are met once; a transition is worth keeping from the second time on
                state[byte] = ()
                return [self.ranks[t] for t in out + self._end(state.last, state.held + piece[at:])]
            else:
                state, tokens = self.step(state, byte)
            if tokens:
                out += tokens
        return [self.ranks[t] for t in out + state.tokens(len(state.held))]

    def _end(self, last: bytes, rest: bytes) -> list[bytes]:
        """The tokens of a piece's last bytes, after the token ``last``.

        Takes the longest token that stays apart from the one before it, and takes that one back where none does.
        A boundary is reached by one way only, so it need not be tried again after that.
        """
        parts, apart = self.parts, self.apart
        found, closed = [], set()
        at, size, before = 0, len(rest), last
        end = min(size, self.longest)
        while at < size:
            while end > at:
                token = rest[at:end]
                if token in parts and end not in closed and (not before or apart(before, token)):
                    break
                end -= 1
            if end > at:
                found.append(token)
                at, before, end = end, token, min(size, end + self.longest)
            elif found:
                closed.add(at)
                end, at = at - 1, at - len(found.pop())
                before = found[-1] if found else last
            else:
                raise ValueError(f"the vocabulary has no tokens for the bytes {rest!r}")
        return found


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        transducer = Transducer(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.memo = PieceMemo(lambda pieces: (array("I", transducer.encode(p.encode())).tobytes() for p in pieces))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.memo.ids(text), "<u4")

    def decode(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of each chunk of ids; a character cut by a chunk's end comes with the next chunk."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield reader.decode(b"".join(map(self.tokens.__getitem__, ids)))
        yield reader.decode(b"", final=True)


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> Codec:
    return Codec(read_ranks(vocabulary))


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids array<int>`` and ``decoded string``, the text that the ids give back.

    Null texts count as empty and give no ids. Columns with these names are replaced. ``vocabulary``
    holds lines of a base64 token and its rank; strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batch: pa.RecordBatch) -> dict:
        codec = _codec(shared.value)
        ids = [codec.encode(t.decode("utf-8", "replace")) for t in raw_texts(batch, text)]
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        flat = np.concatenate([*ids, np.empty(0, "<u4")]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                "decoded": pa.array(("".join(codec.decode([i.tolist()])) for i in ids), pa.string())}

    return add_columns(docs, encode, "ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Token counts of all documents with digests of their ids and of the decoded text."""
    encoded = encode_texts(documents(spark, folder).select("doc_id", "text"), vocabulary_file(vocabulary))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
