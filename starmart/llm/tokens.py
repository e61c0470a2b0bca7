"""Batch tokenization that gives the same ids as encoding each text with the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across a word's leading space. Texts can therefore be
split at those spaces, and each distinct word needs to be encoded only once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.memory import release_freed_memory

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits each encoder's word cache to about 60 MB.
_MAX_CACHED_WORDS = 1_250_000
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_WORDS_PER_CALL = 256

# Bytes that can start a whitespace character in UTF-8. Text is not split before these.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """Encodes text using a JSON tokenizer ``definition``, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _splits_at_spaces(json.loads(definition))
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids for each text. Texts must be valid UTF-8."""
        if not self._is_wordwise:
            return [np.array(self._ids(text), TOKEN_ID_DTYPE) for text in texts]
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        del words
        release_freed_memory()
        _, offsets, data = (
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        bounds = (
            np.frombuffer(offsets, np.int64)[text_offsets] // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(np.frombuffer(data, TOKEN_ID_DTYPE, bounds[-1]), bounds[1:-1])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids for distinct words, encoding and caching only the cache misses."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        new_entries = pa.table(
            [cache_misses, self._encode_words(cache_misses)], schema=_WORD_CACHE_SCHEMA
        )
        self._known = pa.concat_tables([self._known, new_entries])
        entries = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        indices = pc.index_in(words, entries["word"].combine_chunks())
        return entries["ids"].take(indices).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, _rejoin_words(word_list))),
            TOKEN_ID_DTYPE,
        )
        # Use each token's known byte length to find where each word's ids end.
        word_offsets = np.cumsum([0, *map(len, word_list)])
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, side="right"
        )
        return _to_binary_array(ids.tobytes(), id_offsets * TOKEN_ID_DTYPE.itemsize)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with its leading space, and the index of each text's first word."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
    is_boundary[bounds - 1] = False
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return _to_binary_array(joined, offsets), np.searchsorted(offsets, bounds)


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _rejoin_words(words: list[bytes]) -> Iterator[bytes]:
    """Concatenate words into batches, joining only where the tokenizer is guaranteed to split."""
    start = 0
    for index, word in enumerate(words):
        starts_at_boundary = (
            len(word) > 1 and word[0] == ord(" ") and not _MAY_BE_SPACE[word[1]]
        )
        if not starts_at_boundary or index - start == _WORDS_PER_CALL:
            yield b"".join(words[start:index])
            start = index
    yield b"".join(words[start:])


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and all(_is_simple_token(token) for token in definition["added_tokens"])
    )


def _is_simple_token(added_token: dict) -> bool:
    text = added_token["content"]
    is_context_sensitive = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return text.isascii() and " " not in text and not is_context_sensitive
