"""Byte-pair encoding of whole texts, with reuse of the chunks that documents share.

The ids are those that the ``tokenizers`` library gives for the same vocabulary file. Two encoders
lead to them:

* ``WordEncoder`` cuts a text at single spaces between other characters. The vocabulary's own
  pattern always cuts there, so each piece can be encoded alone and remembered.
* ``ChunkEncoder`` cuts a text where a rolling hash of its bytes says so. Equal passages of
  different documents fall into equal chunks, which are encoded once. At a joint the ids can differ
  from those of the whole text. So the stretch around each joint is encoded anew, and it grows
  over further chunks until both its ends are cuts that the whole text has too.

Both keep what they remember within a bound; beyond it they start anew.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import tiktoken

#: How a text falls into parts before pairs are merged. Each part is encoded alone.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that one Python worker remembers of pieces, and again of chunks, about.
REMEMBERED = 200_000_000
#: Bytes that a remembered piece or chunk takes besides its text and ids, about.
_EACH = 200
#: Characters of the longest piece, and bytes of the longest chunk, that is remembered.
LONGEST, LONGEST_CHUNK = 64, 16_384
#: Bytes that the rolling hash covers, and bytes of a chunk on average.
ROLLING = 16
CHUNK_BYTES = 512


def byte_letters() -> dict[str, int]:
    """The vocabulary file writes each byte as one letter: itself if it can be seen, else from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The merges of a byte-level vocabulary file, and the bytes of each id."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
    names = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        names[i] = token
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), names


#: A single space between two characters that aren't white space. The pattern always cuts there.
_SURE = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        self._encoding, self.names = load(path)
        self._special = [t for t in self._encoding.special_tokens_set]
        self._spaced = np.array([t[:1] == b" " for t in self.names])
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        first, *rest = text.split(" ")
        known = self._known
        if rest and not first[-1:].isspace():
            try:
                return self.alone(first) + b"".join([known[p] for p in rest])
            except KeyError:
                # only pieces that no white space touches are ever remembered
                new = {p for p in rest if p not in known}
                if "" not in new and not any(p[0].isspace() or p[-1].isspace() for p in new):
                    self._learn(rest, new)
                    ids = self.alone(first) + b"".join([known[p] for p in rest])
                    for p in [p for p in new if len(p) > LONGEST]:
                        del known[p]
                    return ids
        first, *rest = _SURE.split(text)
        return b"".join([self.alone(first), *(known.get(p) or self.alone(" " + p) for p in rest)])

    def alone(self, text: str) -> bytes:
        """Ids of a short text, past the memory."""
        if not text:
            return b""
        if any(t in text for t in self._special):
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def _learn(self, pieces: list[str], new: set[str]) -> None:
        """Encode the new pieces together. Each holds one space, at its start, which shows where its ids begin."""
        if self._bytes > REMEMBERED:
            self._known.clear()
            self._bytes = 0
            new |= set(pieces)
        ids = np.frombuffer(self.alone(" " + " ".join(new)), np.uint32)
        self._bytes += 2 * ids.nbytes + _EACH * len(new)
        data, starts = ids.tobytes(), (4 * np.flatnonzero(self._spaced[ids])).tolist()
        self._known.update(zip(new, [data[i:j] for i, j in pairwise([*starts, len(data)])]))


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks of UTF-8 ``data`` begin, by its content alone; never within a character."""
    if len(data) <= ROLLING:
        return np.empty(0, np.int64)
    value = np.zeros(len(data) - ROLLING, np.uint32)
    for k in range(ROLLING):
        value = value * np.uint32(0x01000193) + data[k : len(data) - ROLLING + k]
    value ^= value >> np.uint32(15)
    chosen = (value * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(CHUNK_BYTES) == 0
    return np.flatnonzero(chosen & (data[ROLLING:] & 0xC0 != 0x80)) + ROLLING


class ChunkEncoder:
    """Encodes texts by chunks that are remembered, and repairs the joints between them."""

    def __init__(self, path: str) -> None:
        self._words = WordEncoder(path)
        self.names = self._words.names
        self._known: dict[bytes, tuple[str, bytes | None, str]] = {}
        self._bytes = 0

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        data = text.encode()
        out, joint = [], ""
        for start, end in pairwise([0, *cuts(np.frombuffer(data, np.uint8)).tolist(), len(data)]):
            before, ids, after = self._known.get(data[start:end]) or self._chunk(data[start:end])
            joint += before
            if ids is not None:
                out += [self._words.encode(joint), ids]
                joint = after
        return b"".join([*out, self._words.encode(joint)])

    def _chunk(self, chunk: bytes) -> tuple[str, bytes | None, str]:
        """Text up to the first sure cut, ids from there to the last one, text after it."""
        if self._bytes > REMEMBERED:
            self._known.clear()
            self._bytes = 0
        text = chunk.decode()
        first, last = _SURE.search(text), len(text)
        while first and not _SURE.match(text, last):
            last = text.rfind(" ", 0, last)
        found = (text[: first.start()], self._words.encode(text[first.start() : last]), text[last:]) if first else (text, None, "")
        if len(chunk) <= LONGEST_CHUNK:
            self._known[chunk] = found
            self._bytes += 3 * len(chunk) + _EACH
        return found
