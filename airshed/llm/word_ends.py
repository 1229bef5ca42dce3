"""Encoding with a vocabulary that marks where words end.

The ids are those that the ``tokenizers`` library gives for the same vocabulary file. White space is
never part of an id, so the pieces of a text between its spaces are encoded alone and remembered.
New pieces of Latin letters go to ``tiktoken`` together, where a space stands for the end of a word.
All others, and those that hold a special token, go to ``tokenizers``.

What is remembered stays below ``REMEMBERED`` bytes, and long pieces are never remembered.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import regex
import tiktoken

from airshed.llm.bpe import byte_letters

#: Bytes that one Python worker remembers, about, and characters of the longest piece among them.
REMEMBERED, LONGEST = 200_000_000, 64
#: Bytes that a remembered piece takes besides its characters.
_PER_PIECE = 200
_END = "</w>"
#: Words as the vocabulary cuts them, once letters are small.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Texts whose small letters and white space every library sees alike.
_PLAIN = regex.compile(r"[\t\n\r\x20-\x7E\xA1-\xFF]*")


@lru_cache(maxsize=1)
def _load(path: str):
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    letters = byte_letters()
    special = [t["content"] for t in file["added_tokens"]]
    ranks = {}
    for token, i in file["model"]["vocab"].items():
        if token not in special:
            word = bytes(letters[c] for c in token.removesuffix(_END))
            ranks[word + b" " if token.endswith(_END) else word] = i
    # each piece holds one space, at its end; one alone stands between two pieces of text
    return Tokenizer.from_file(path), tiktoken.Encoding(os.path.basename(path), pat_str=r"[^ ]+ | ", mergeable_ranks=ranks,
                                                        special_tokens={}), special, ranks[b" "]


class WordEndEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole, self._plain, self._special, self._between = _load(path)
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        pieces = text.split(" ")
        new = set(pieces).difference(self._known)
        if not new:
            return b"".join(map(self._known.__getitem__, pieces))
        self._learn(new)
        ids = b"".join(map(self._known.__getitem__, pieces))
        for p in [p for p in new if len(p) > LONGEST]:
            del self._known[p]
        if self._bytes > REMEMBERED:
            self._known.clear()
            self._bytes = 0
        return ids

    def _learn(self, new: set[str]) -> None:
        plain, text = list(new), " ".join(new)
        if not self._is_plain(text):
            plain = [p for p in new if self._is_plain(p)]
            for p in new.difference(plain):
                self._known[p] = array("I", self._whole.encode(p, add_special_tokens=False).ids).tobytes()
            text = " ".join(plain)
        if plain:
            text = _WORD.sub(r"\g<0> ", text.lower())
            for mark in "\t\n\r":
                text = text.replace(mark, "")
            ids = self._plain.encode_to_numpy(text, disallowed_special=())
            data, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self._between)).tolist()
            self._known.update(zip(plain, [data[a + 4 : b] for a, b in pairwise([-4, *ends, len(data)])]))
        self._bytes += len(text) + _PER_PIECE * len(new)

    def _is_plain(self, text: str) -> bool:
        return _PLAIN.fullmatch(text) is not None and not any(t in text for t in self._special)
