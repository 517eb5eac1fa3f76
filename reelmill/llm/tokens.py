"""Tokenize text into token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import string
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    mix64,
)

# An encoder clears its word cache once the cached words exceed this size.
_MEMORY_BYTES = 2**24

# Words per tokenizer call. The tokenizer needs a few hundred bytes of memory per token.
_WORD_BATCH_SIZE = 4096

# Width of the hash used to prefilter cached words before comparing their bytes.
_SLOT_BITS = 21

# The first and second-to-last UTF-8 bytes of every non-ASCII whitespace character.
_UTF8_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_UTF8_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, shipped with the job, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load the file `name` from `folder`, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)


class Encoder:
    """Encodes batches of texts as token ids.

    In plain byte-level BPE, a word's token ids do not depend on its context. Each distinct word can
    then be tokenized once and cached, which is several times faster and gives identical ids.

    Attributes:
        id_type: The narrowest NumPy dtype that holds every token id.
        by_word: Whether the vocabulary supports per-word encoding.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        config = json.loads(vocabulary.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config["added_tokens"]
        reserved = set("".join(token["content"] for token in added_tokens))
        model = config["model"]
        vocab = config["model"]["vocab"]
        self.by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not model.get("dropout")
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and all(byte in vocab for byte in ByteLevel.alphabet())
            and not reserved & set(string.whitespace)
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        )
        ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        max_id = max(vocabulary.end_id, *ids, *(token["id"] for token in added_tokens))
        self.id_type = "<u2" if max_id < 2**16 else "<u4"
        self._vocabulary = vocabulary
        self._punctuation = [
            ord(char) for char in string.punctuation if char not in reserved
        ]
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with the end id after each text, and the per-text offsets."""
        ids, offsets = (
            self._word_by_word(texts) if self.by_word else self._text_by_text(texts)
        )
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token in a byte-level vocabulary, indexed by token id."""
        vocab = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        lengths[list(vocab.values())] = list(map(len, vocab))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.binary())
        self._slots = np.zeros(0, np.int32)

    def _text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in _decode_strings(texts)
        )
        ids_per_text = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            list(map(len, ids_per_text))
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary_array(texts)
        is_boundary = _find_token_boundaries(data, self._punctuation)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        word_ids = self._ids_of(words.dictionary).take(words.indices)
        ids, id_offsets = from_binary_array(word_ids, self.id_type)
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _MEMORY_BYTES:
            self._forget()
        slots = _hash_to_slots(words)
        is_used = np.zeros(2**_SLOT_BITS, bool)
        is_used[slots] = True
        candidates = np.flatnonzero(is_used[self._slots])
        matches = pc.index_in(self._words.take(candidates), words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = candidates[
            pc.indices_nonzero(matches.is_valid())
        ]
        is_miss = cache_indices < 0
        misses = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        # Update all cache arrays in one assignment so they stay consistent if the task fails here.
        self._slots, self._words, self._word_ids = (
            np.concatenate([self._slots, slots[is_miss]]),
            pa.concat_arrays([self._words, misses]),
            pa.concat_arrays([self._word_ids, *map(self._encode_words, batches)]),
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        The tokenizer is faster on a few long strings, so adjacent words stay concatenated wherever
        no token can span them. Token byte lengths then map each token back to its word.
        """
        data, offsets = from_binary_array(pa.array(_decode_strings(words), pa.string()))
        splits = offsets[1:-1][
            ~_find_token_boundaries(data, self._punctuation)[offsets[1:-1]]
        ]
        chunks = _decode_strings(
            to_binary_array(data, np.concatenate([[0], splits, [len(data)]]))
        )
        [encoding] = self._tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return an encoder getter for tasks. Each worker caches its encoder in the broadcast value."""
    broadcast = spark.sparkContext.broadcast(asdict(vocabulary))

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(Vocabulary(**broadcast.value))
        return broadcast.value["encoder"]

    return get_encoder


def _decode_strings(column: pa.Array) -> list[str]:
    values = column.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Hash each word's length and first eight bytes to a slot index."""
    data, offsets = from_binary_array(words)
    padded = np.pad(data, (0, 8))
    lengths = np.diff(offsets).astype(np.uint64)
    raw_prefixes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)[offsets[:-1]]
    prefixes = raw_prefixes << 8 * (8 - np.clip(lengths, 1, 8))
    return (mix64(mix64(prefixes) + lengths) >> 64 - _SLOT_BITS).astype(np.int32)


def _find_token_boundaries(data: np.ndarray, punctuation: list[int]) -> np.ndarray:
    """Return a mask of the byte offsets that no token can span, regardless of wider context.

    These occur at the start of whitespace, after a single newline, and between an ASCII letter and
    punctuation.
    """
    data, is_boundary = np.pad(data, (0, 2)), np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_bytes = data[spaces - 1]
    maybe_utf8_space = np.isin(data[spaces - 2], _UTF8_SPACE_PENULTIMATE_BYTES)
    space_starts = spaces[
        (prev_bytes > 0x20) & ((prev_bytes < 0x80) | ~maybe_utf8_space)
    ]
    is_boundary[space_starts] = True

    line_starts = space_starts[data[space_starts] == ord("\n")] + 1
    is_boundary[
        line_starts[
            (data[line_starts] > 0x20)
            & ~np.isin(data[line_starts], _UTF8_SPACE_LEAD_BYTES)
        ]
    ] = True

    punct_idx = np.flatnonzero(np.isin(np.arange(256), punctuation).take(data))
    is_boundary[
        punct_idx[np.isin(data[punct_idx - 1], list(string.ascii_letters.encode()))]
    ] = True
    return is_boundary
