"""Tokenization with a ``tokenizers`` file, using a per-task cache to avoid re-encoding repeated words."""

import json
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shardlearn.llm.kernels.ragged import (
    StringMemoizer,
    Ragged,
    sizes_to_bounds,
    from_list_array,
    utf8_bytes,
)
from shardlearn.llm.kernels.words import is_whitespace

CHUNK_BYTES = 4 << 20


class Encoder:
    """Produces the same ids as running the tokenizer on each full text, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and repeated
    segments are read from a cache. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _is_plain_byte_level_bpe(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._memo = StringMemoizer(self._encode_parts, kept_bytes=8 << 20)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text as uint32."""
        if self._memo is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return from_list_array(pa.array(ids, pa.list_(pa.uint32())))
        data = utf8_bytes(texts)
        offsets = _find_safe_split_points(data)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data.values)
        )
        ids = from_list_array(self._memo(segments))
        # Arrow's memory pool would otherwise retain the lookup's hash tables for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return Ragged(ids.values, ids.bounds[np.searchsorted(offsets, data.bounds)])

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        """Encode segments in batches, recovering the segment boundaries from the token byte lengths."""
        encodings = (
            self._tokenizer.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(segments.to_numpy(zero_copy_only=False), 64)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return Ragged(
            ids,
            np.searchsorted(
                sizes_to_bounds(self._token_bytes[ids]), utf8_bytes(segments).bounds
            ),
        ).to_arrow()


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, with the default split regex and a token for every byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens_are_safe = all(
        token["content"].isascii()
        and not any(
            character.isspace() or character in ".," for character in token["content"]
        )
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", ())
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and model.get("type") == "BPE"
        and not (
            model.get("dropout")
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and added_tokens_are_safe
    )


def _find_safe_split_points(texts: Ragged) -> np.ndarray:
    """Return byte offsets at which the pre-tokenizer always splits.

    These are text boundaries, word ends before whitespace, and positions between a letter and a period or comma.
    """
    prev_byte = texts.values[:-1]
    next_byte = texts.values[1:]
    is_visible = (prev_byte > 32) & (prev_byte < 127)
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    is_visible[1:] |= (prev_byte[:-1] >= 0xC3) & (prev_byte[:-1] <= 0xDF)
    is_letter = ((prev_byte | 32) >= ord("a")) & ((prev_byte | 32) <= ord("z"))
    split_mask = np.zeros(len(texts.values) + 1, bool)
    split_mask[1:-1] = (is_visible & is_whitespace(next_byte)) | (
        is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    split_mask[texts.bounds] = True
    return np.flatnonzero(split_mask)
