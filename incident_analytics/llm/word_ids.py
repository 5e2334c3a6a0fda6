"""Token ids of many texts, encoding each distinct word once.

Texts come as Arrow lists of words whose ids don't depend on their
neighbours.  Words repeat a great deal, so ids are looked up by distinct word
and gathered by Arrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

#: Distinct words whose ids a task keeps at hand, about 200 bytes each; beyond
#: it, those used since the last time that it was full stay for as many more.
CACHED_WORDS = 250_000
#: Words gathered at a time, but for longer texts, which stay whole.
WORDS_AT_ONCE = 500_000


class WordIds:
    """``encode(word)`` gives a word's ids as little-endian 32-bit integers."""
    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _packed(self, words: list[str]) -> list[bytes]:
        if len(self._known) > CACHED_WORDS:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        packed = list(map(known.get, words))
        for i, found in enumerate(packed):
            if found is None:
                word = words[i]
                packed[i] = known[word] = older.get(word) or self._encode(word)
        return packed

    def of_texts(self, texts) -> Iterator:
        """The ids of each text in turn, as numpy arrays; ``texts`` is an
        Arrow list array of words without nulls."""
        ends = texts.offsets.to_numpy()
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + WORDS_AT_ONCE, "right")) - 1)
            part = texts.slice(start, stop - start)
            words = part.flatten().dictionary_encode()
            # By way of numpy, which makes strings far faster than to_pylist().
            packed = self._packed(words.dictionary.to_numpy(zero_copy_only=False).tolist())
            size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            by_word = pa.LargeListArray.from_arrays(
                np.concatenate([[0], np.cumsum(size)]), np.frombuffer(b"".join(packed), "<u4"))
            taken = by_word.take(words.indices)
            found, after = taken.values.to_numpy(), taken.offsets.to_numpy()
            for a, b in pairwise(after[ends[start:stop + 1] - ends[start]].tolist()):
                yield found[a:b]
            start = stop
