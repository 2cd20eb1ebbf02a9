"""Token ids of byte-level BPE vocabularies, with repeated words encoded once.

A byte-level tokenizer first cuts a text into short pieces (a word with the space before it, a
number, a run of signs, white space) and encodes each on its own. Here numpy finds the pieces,
and the tokenizer only gets those that this process has not encoded lately.
"""

from __future__ import annotations

import os
import unicodedata
from functools import cache
from itertools import chain

import numpy as np

_LETTER, _NUMBER, _SPACE, _OTHER, _UNSURE, _END = range(6)
_MARK = chr(0x10FFFF)  # between texts; where it stands counts, not what it is
#: White space as Unicode defines it.
_BLANK = {*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Places for encoded pieces, and ids kept before all are dropped.
PLACES, KEPT = 1 << 20, 1 << 22
TOGETHER = 1 << 12  # pieces in one call of the tokenizer
LONG = 64  # characters of a piece that are hashed side by side with other pieces


@cache
def _classes() -> np.ndarray:
    """The class of every character; unsure where Unicode versions differ."""

    def kind(code: int, names) -> int:
        first = names.category(chr(code))[0]
        return _SPACE if code in _BLANK else {"L": _LETTER, "N": _NUMBER}.get(first, _OTHER)

    old = unicodedata.ucd_3_2_0
    table = np.full(0x110000, _UNSURE, np.uint8)
    for code in range(0x30000):
        if old.category(chr(code)) != "Cn" and (k := kind(code, unicodedata)) == kind(code, old):
            table[code] = k
    return table


def cuts(text: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the pieces of a text begin, from its characters and their classes."""
    n = len(text)
    change = np.ones(n, bool)
    change[1:] = kinds[1:] != kinds[:-1]
    blank = kinds == _SPACE
    change[1:] |= kinds[1:] == _END
    start = change.copy()
    # The last white space before something else stands alone, or joins it if it is a space.
    last = np.zeros(n, bool)
    last[:-1] = blank[:-1] & ~blank[1:] & (kinds[1:] != _END)
    start |= last
    joined = np.flatnonzero(last & (text == 32))
    start[joined + 1] = False
    # 's 't 'm 'd 're 've 'll are pieces if no sign or space precedes the apostrophe.
    for at in np.flatnonzero((text[:-1] == 39) & start[:-1] & (kinds[1:] == _LETTER)).tolist():
        following = "".join(map(chr, text[at + 1 : at + 3].tolist()))
        size = 1 if following[:1] in "stmd" else 2 if following in ("re", "ve", "ll") else 0
        if size:
            start[at + 1] = False
            if at + 1 + size < n and kinds[at + 1 + size] == _LETTER:
                start[at + 1 + size] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes texts with the tokenizer file at `path`, which may know added tokens such as an end mark."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(PLACES, np.uint64)
        self.at = np.zeros(PLACES, np.int64)
        self.sizes = np.zeros(PLACES, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _plain(self, texts: list[str]) -> list[list[int]]:
        # The tokenizer's results hold much more than ids, so only some exist at a time.
        parts = (texts[i : i + TOGETHER] for i in range(0, len(texts), TOGETHER))
        return [e.ids for p in parts for e in self.tokenizer.encode_batch_fast(p, add_special_tokens=False)]

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """The ids of each text, followed by the id `end`."""
        if not texts:
            return []
        whole = _MARK.join(texts) + _MARK
        letters = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        marks = np.cumsum(lengths + 1) - 1
        kinds = _classes()[letters]
        kinds[marks] = _END
        unsure = np.maximum.reduceat(kinds == _UNSURE, marks - lengths)
        if any(t in whole for t in self.added):
            unsure |= [any(t in text for t in self.added) for text in texts]
        begin = cuts(letters, kinds)
        ids, total = self._pieces(whole, letters, begin, kinds[begin] == _END, end)
        ends = total[np.searchsorted(begin, marks)]
        out = np.split(ids, ends[:-1])
        for i in np.flatnonzero(unsure).tolist():
            out[i] = np.array([*self._plain([texts[i]])[0], end], np.uint32)
        return out

    def _pieces(self, text: str, letters: np.ndarray, begin: np.ndarray, marks: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many there are up to each piece; marks between texts become `end`."""
        ends = np.append(begin[1:], len(letters))
        hashes = self._hashes(text, letters, begin, ends)
        place = (hashes >> np.uint64(64 - 20)).astype(np.int64)
        at, sizes = self.at[place], self.sizes[place]
        missing = np.flatnonzero((self.keys[place] != hashes) & ~marks)
        if len(missing):
            new, first, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
            own = missing[first]
            found = self._plain([text[a:b] for a, b in zip(begin[own].tolist(), ends[own].tolist())])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            if self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint32)])
            self.ids[self.used : self.used + len(flat)] = flat
            begins = self.used + np.cumsum(lengths) - lengths
            self.used += len(flat)
            at[missing], sizes[missing] = begins[again], lengths[again]
            spot = place[own]
            self.keys[spot], self.at[spot], self.sizes[spot] = new, begins, lengths
        at[marks], sizes[marks] = 0, 1
        total = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(at - (total - sizes), sizes) + np.arange(int(total[-1]))]
        ids[total[marks] - 1] = end
        if self.used > KEPT:
            self._clear()
        return ids, total

    @staticmethod
    def _hashes(text: str, letters: np.ndarray, begin: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash for each piece, built up character by character over all pieces at once."""
        sizes = ends - begin
        hashes = sizes.astype(np.uint64)
        order = np.argsort(-np.minimum(sizes, LONG).astype(np.int8), kind="stable")
        count = len(sizes) - np.cumsum(np.bincount(np.minimum(sizes, LONG), minlength=LONG + 1))
        for k, n in enumerate(count[:-1].tolist()):
            some = order[:n]
            h = (hashes[some] ^ letters[begin[some] + k]) * _BASE
            hashes[some] = h ^ (h >> np.uint64(29))
        for i in np.flatnonzero(sizes > LONG).tolist():
            hashes[i] ^= np.uint64(hash(text[begin[i] : ends[i]]) & 0xFFFFFFFFFFFFFFFF)
        return hashes * _BASE


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, so that later tasks find its pieces."""
    return Encoder(path)
