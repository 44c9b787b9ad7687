"""Token ids of whole batches of texts.

A tokenizer that never joins across white space gives a text the ids of its words, so each
distinct word of a batch is encoded once, and the words that a worker remembers only once.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from clicktrail.llm.text_arrays import concatenated, utf8, word_spans

# Encoded stems, and words ready with their punctuation, that a worker keeps from task to task.
REMEMBERED_STEMS = 300_000
REMEMBERED_WORDS = 300_000
# The tokenizer's own record of a word is large, so only some are held at a time.
ENCODED_AT_ONCE = 5_000
PUNCTUATION = ".,;:!?"


class WordTokenizer:
    """``encode`` returns the ids of all texts in one array and where each text's ids start."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.stems: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(texts)
        starts, _, first_word = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # a word's slice runs to the next word; the white space in between makes no token
        borders = np.append(starts, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                      [None, pa.py_buffer(borders), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        ids = self._ids_of_words(coded.dictionary.to_pylist())
        which = coded.indices.to_numpy()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at = np.cumsum(lengths) - lengths
        word_lengths = lengths[which]
        flat = np.frombuffer(b"".join(ids), np.uint32)[concatenated(at[which], word_lengths)]
        return flat, np.append(0, np.cumsum(word_lengths))[first_word]

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as packed 32-bit numbers.  Closing punctuation after letters is a
        token run of its own, so a new word is looked up without it.  That does not hold where a
        letter's lower case ends in a mark that joins the punctuation, as with a dotted capital I."""
        found = [self.words.get(w) for w in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        parts = []
        for i in new:
            word = words[i].decode().strip(" \t\n\v\f\r")
            stem = word.rstrip(PUNCTUATION)
            apart = stem.isalpha() and stem.lower().isalpha()
            parts.append((stem.lower() if stem.isascii() else stem, word[len(stem):]) if apart else (word, ""))
        missing = list({p for pair in parts for p in pair if p not in self.stems})
        stems = {}
        for i in range(0, len(missing), ENCODED_AT_ONCE):
            some = missing[i:i + ENCODED_AT_ONCE]
            stems.update(zip(some, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(some, add_special_tokens=False))))
        if len(self.stems) + len(stems) <= REMEMBERED_STEMS:
            self.stems.update(stems)
        for i, (stem, rest) in zip(new, parts):
            ids = self.stems.get(stem) or stems.get(stem, b"")
            if rest:
                ids += self.stems.get(rest) or stems.get(rest, b"")
            found[i] = ids
            if len(self.words) < REMEMBERED_WORDS:
                self.words[words[i]] = ids
        return found


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer, with the words that it remembers."""
    return WordTokenizer(path)
