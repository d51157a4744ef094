"""Cutting text where the split pattern of byte-level BPE vocabularies always cuts."""

from __future__ import annotations

import re

import regex

#: The split pattern that belongs to the vocabularies: contractions, letters, digits, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONGEST_KEPT = 64

_matches = regex.compile(SPLIT_PATTERN).findall
_long_space = re.compile(r"\s\s(?:\s|\Z)").search
_joined_mark = re.compile(r"[\W_][.,]").search


def pieces(text: str) -> list[str]:
    """Pieces of ``text`` that can be tokenised one by one.

    The pattern never matches across the start of a space or line break unless
    white space runs on for three characters or to the end of the text, nor from a
    letter or digit to a full stop or comma.  Most texts are cut there by plain string
    methods, the others by the pattern itself.  A piece may hold several matches of the
    pattern, or none.
    """
    if "\0" in text or _long_space(text):
        return _matches(text)
    if not _joined_mark(text):
        text = text.replace(",", "\0,").replace(".", "\0.")
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def matches(piece: str) -> list[str]:
    """The pattern's matches in a piece."""
    return _matches(piece)


class PieceCache(dict):
    """Packed token ids of pieces met before.

    When it is full it becomes the old half, from which pieces still in use move over, so
    memory stays bounded and frequent pieces stay known.  Pieces too long to be frequent are
    encoded each time.
    """

    def __init__(self, encode, size: int = 1 << 18):
        super().__init__()
        self._encode, self._size, self._old = encode, size, {}

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > LONGEST_KEPT:
            return self._encode(piece)
        if len(self) >= self._size:
            self._old = dict(self)
            self.clear()
        ids = self._old.get(piece)
        if ids is None:
            ids = self._encode(piece)
        self[piece] = ids
        return ids
