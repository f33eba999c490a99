"""Splitting of texts for byte-level BPE vocabularies, with a memo of the pieces met so far."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import regex

# Unicode white space; Python's own class also counts the four ASCII separators, which the vocabularies' pattern does not
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _pattern(space: str, letter: str, digit: str) -> str:
    # nearly all pieces are words, so these are tried first; no other kind of piece can start like one
    return (rf" ?[{letter}]+| ?[{digit}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letter}{digit}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


PATTERN = _pattern(_SPACE, r"\p{L}", r"\p{N}")
_split_any = regex.compile(PATTERN).findall
_split_ascii = re.compile(_pattern(r"\t-\r\x20", "A-Za-z", "0-9")).findall
MEMO_PIECES = 500_000
MEMO_LENGTH = 100


def split_text(text: str) -> list[str]:
    """The pieces of a text. ASCII texts take the standard library's expressions, which are faster."""
    return _split_ascii(text) if text.isascii() else _split_any(text)


class PieceMemo:
    """Encodes texts piece by piece; each distinct piece is encoded once while it is remembered.

    Ids are kept as little-endian unsigned 32-bit numbers. The memo is emptied when it holds
    more than ``size`` pieces, and forgets pieces of over ``MEMO_LENGTH`` characters after their text. That
    bounds a worker's memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], size: int = MEMO_PIECES):
        self.encode, self.size = encode, size
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        pieces = split_text(text)
        if len(self.known) > self.size:
            self.known.clear()
        new = list(set(pieces).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        ids = b"".join(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > MEMO_LENGTH:
                del self.known[piece]
        return ids
