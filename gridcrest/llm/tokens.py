"""Encode batches of text as token IDs. Words repeat across a corpus, so they are cached to avoid retokenizing them."""

import json
import re
from array import array
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CACHE_GENERATION_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 120
_WORD_DELIMITERS = b" \n.,"

# A byte-level pre-tokenizer never splits a word that matches this pattern.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies map non-printable Latin-1 bytes to consecutive code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether text can be split at the :func:`_find_word_starts` boundaries without changing its tokens."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"]
            or set(token["content"].encode()) & set(_WORD_DELIMITERS)
            or _PLAIN_WORD.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Flag each space or line feed after a visible character, and each period or comma after an ASCII letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space, is_line_feed, is_period, is_comma = (
        data[1:] == byte for byte in _WORD_DELIMITERS
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_visible[:-1] & (is_space | is_line_feed) | is_letter[:-1] & (
        is_period | is_comma
    )
    return is_start


def _compute_offsets(values: pa.Array) -> np.ndarray:
    return np.concatenate(
        [[0], np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)]
    )


class CachingEncoder:
    """A tokenizer with a bounded word cache, built from the contents of a tokenizer JSON file.

    The cache has two generations. When the current one fills up, words that appear only in the older one are evicted.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _respects_word_boundaries(json.loads(definition))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0

    def _tokenize(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its token IDs. Plain words go directly to the model, which is three times as fast."""
        model, remaining_words = self.tokenizer.model, []
        for word in words:
            if self.by_words and _PLAIN_WORD.fullmatch(word):
                tokens = model.tokenize(
                    word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
                yield word, array("I", [token.id for token in tokens]).tobytes()
            else:
                remaining_words.append(word)
        for batch in batched(remaining_words, 4096):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = array("I", encoding.ids).tobytes()
            bounds = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from zip(
                batch, (ids[start:end] for start, end in zip(bounds, bounds[1:]))
            )

    def _look_up(self, words: list[str]) -> list[bytes]:
        if self.known_bytes > _CACHE_GENERATION_BYTES:
            self.older, self.known, self.known_bytes = self.known, {}, 0
        cached_ids = list(map(self.known.get, words))
        new_entries = {
            word: self.older.get(word)
            for word, ids in zip(words, cached_ids)
            if ids is None
        }
        new_entries.update(
            self._tokenize([word for word, ids in new_entries.items() if ids is None])
        )
        self.known |= new_entries
        self.known_bytes += _CACHE_ENTRY_BYTES * len(new_entries) + 2 * sum(
            map(len, new_entries.values())
        )
        new_ids = iter(new_entries.values())
        return [next(new_ids) if ids is None else ids for ids in cached_ids]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token IDs, identical to tokenizing the whole text. A null text gives an empty array."""
        texts = texts.fill_null("").cast(pa.large_binary())
        data = b"".join(texts.to_pylist())
        offsets = _compute_offsets(texts)
        is_start = (
            _find_word_starts(np.frombuffer(data, np.uint8))
            if self.by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_start[offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dictionary_array = words.dictionary_encode()
        vocabulary = dictionary_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_per_word = pa.array(self._look_up(vocabulary), pa.large_binary()).take(
            dictionary_array.indices
        )
        bounds = (
            _compute_offsets(ids_per_word)[np.searchsorted(word_offsets, offsets)] // 4
        )
        return np.split(
            np.frombuffer(ids_per_word.buffers()[2] or b"", np.uint32, bounds[-1]),
            bounds[1:-1],
        )
