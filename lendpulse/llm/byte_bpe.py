"""Whole texts to token ids with a byte-level BPE tokenizer file, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from lendpulse.llm.common import utf8

#: Distinct words a worker remembers before it starts afresh; about 150 bytes each.
REMEMBERED = 1_000_000
#: Words handed to the tokenizer as one text.
_TOGETHER = 100

#: Bytes that surely belong to a character other than white space: as its only byte, and as its first one.
_FILLED = np.zeros(256, bool)
_FILLED[0x21:0x80] = True
_BEGINS = _FILLED.copy()
_BEGINS[0xC3:] = True
_BEGINS[[0xE1, 0xE2, 0xE3]] = False
#: A space in the spelling of tokenizer files, and words whose only white space is the space they begin with.
_SPACE, _PLAIN = "\u0120", re.compile(r" \S+").fullmatch
_encoders: dict[str, WordEncoder] = {}


def cut_words(texts: list[str | None]) -> tuple[np.ndarray, pa.Array, list[str]]:
    """All texts in parts that are tokenized independently: words, each with the space before it, and line ends. They join to the texts.

    Returns the index of each text's first word (one more entry for the end),
    each word's place among the distinct ones, and the distinct words. A text
    is cut before a space that follows a filled character or precedes one, and
    on both sides of a line end between two of them.
    """
    data, text_at = utf8(pa.array(texts, pa.large_string()))
    begins = np.zeros(len(data) + 1, bool)
    begins[text_at] = True
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    begins[at[_FILLED[data[at - 1]] | _BEGINS[data[at + 1]]]] = True
    at = np.flatnonzero(data[1:-1] == 0x0A) + 1
    at = at[_FILLED[data[at - 1]] & _BEGINS[data[at + 1]]]
    begins[at] = begins[at + 1] = True
    at = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
    return np.searchsorted(at, text_at), words.indices, words.dictionary.to_pylist()


def joined(values: list[bytes] | list[str], words: pa.Array, first: np.ndarray) -> list[bytes]:
    """For each text, the values of its words in a row."""
    _, offsets, data = pa.array(values, pa.large_binary()).take(words).buffers()
    ends = np.frombuffer(offsets, np.int64)[first] if len(words) else first
    held = memoryview(data or b"")
    return [bytes(held[lo:hi]) for lo, hi in zip(ends[:-1], ends[1:], strict=True)]


class WordEncoder:
    """Encodes texts word by word with the tokenizers library.

    Byte-level pre-tokenization never joins a word with the one before it, so
    a text's ids are those of its words, each with the space in front of it.
    Special tokens' strings count as ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins[[k for token, k in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _learn(self, words: list[str]) -> None:
        """Encode words that begin with their only space, many as one text. Each begins where a token begins with a space."""
        texts = ["".join(words[lo : lo + _TOGETHER]) for lo in range(0, len(words), _TOGETHER)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, self.dtype) for x in found])
        at = (np.append(np.flatnonzero(self.begins[ids]), len(ids)) * self.dtype.itemsize).tolist()
        own = map(ids.tobytes().__getitem__, map(slice, at[:-1], at[1:]))
        self.known.update(zip(words, own, strict=True))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``dtype``."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        first, words, distinct = cut_words(texts)
        ids = [*map(self.known.get, distinct)]
        new = [k for k, own in enumerate(ids) if own is None]
        plain = [distinct[k] for k in new if _PLAIN(distinct[k])]
        for lo in range(0, len(plain), 10_000):
            self._learn(plain[lo : lo + 10_000])
        other = [distinct[k] for k in new if distinct[k] not in self.known]
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, self.dtype).tobytes()
        for k in new:
            ids[k] = self.known[distinct[k]]
        return joined(ids, words, first)


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
