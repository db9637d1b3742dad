"""Token ids of texts under a byte-level BPE vocabulary, with each distinct word encoded once per worker.

Byte-level BPE never merges across the start of a word with its space, so a
text's ids are those of its words in a row.  Words are found and looked up by
hash in whole slices of texts; only new ones reach the tokenizer.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache, partial

import numpy as np
import tiktoken

from keyflow.llm.textbytes import IS_SPACE, word_hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks that are one token each, wherever they stand in a text.
SPECIAL = {"<|endoftext|>": 50256}
#: Special marks, and white space beyond ASCII, in UTF-8; texts with them are encoded whole.
WHOLE = re.compile(b"|".join(re.escape(mark.encode()) for mark in SPECIAL) + rb"|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
#: Known words are forgotten when there are so many, so that a worker's memory stays bounded.
MOST_WORDS = 1_000_000


class TokenIds:
    """Encoder for one rank file (a base64 token and its id on each line)."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = partial(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL).encode, allowed_special="all")
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.sizes = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)

    def _learn(self, key: int, word: bytes) -> None:
        ids, n = self.encode(word.decode("utf-8", "replace")), len(self.place)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (self.used + len(ids)))
        if n == len(self.starts):
            self.starts, self.sizes = np.resize(self.starts, 2 * n), np.resize(self.sizes, 2 * n)
        self.ids[self.used : self.used + len(ids)] = ids
        self.place[key], self.starts[n], self.sizes[n] = n, self.used, len(ids)
        self.used += len(ids)

    def slice_ids(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of each of a slice's texts."""
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        raw = data.tobytes()
        if WHOLE.search(raw):
            texts = (raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))
            if len(offsets) == 2:
                return [np.array(self.encode(t.decode("utf-8", "replace")), np.uint32) for t in texts]
            return [self.slice_ids(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
        if len(self.place) > MOST_WORDS:
            self._forget()
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        space = IS_SPACE[data]
        before, after = np.r_[False, space[:-1]] & ~edge[:-1], np.r_[space[1:], False] | edge[1:]
        # A run of white space is cut before its last character, which leads the next word if it is a space.
        led = before & ~space & (np.r_[np.uint8(0), data[:-1]] != 0x20)
        starts = np.flatnonzero(edge[:-1] | (space & ~before) | (space & ~after) | led)
        keys, first, where = np.unique(word_hashes(data, starts, spaces=True), return_index=True, return_inverse=True)
        ends = np.r_[starts[1:], len(data)]
        places = []
        for key, i in zip(keys.tolist(), first.tolist(), strict=True):
            if key not in self.place:
                self._learn(key, raw[starts[i] : ends[i]])
            places.append(self.place[key])
        word = np.array(places, np.int64)[where]
        sizes = self.sizes[word]
        total = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.starts[word] - total[:-1], sizes)]
        cuts = total[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def token_ids(ranks_path: str) -> TokenIds:
    """The worker's encoder, kept between tasks."""
    return TokenIds(ranks_path)
