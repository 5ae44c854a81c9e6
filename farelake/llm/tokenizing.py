"""Encode texts as token ids, with a cache so each distinct word is tokenized only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from farelake.llm import arrays
from farelake.llm.arrays import TextBuffer

REMEMBERED_CHUNKS = 1_000_000

_BYTES_PER_CALL = 2**14
# Bit 1 marks bytes that can precede a whitespace split; bit 2, a punctuation split.
_CUT_AFTER = arrays.build_byte_class_table(
    rb"[^0-9A-Za-z\x00-\x20]", rb"(?!)", rb"[0-9A-Za-z]"
)
_CUT_BEFORE = arrays.build_byte_class_table(rb"[\x20\n]", rb"[!-/:-@\[-`{-~]")
# The second-to-last byte of every non-ASCII whitespace character is one of these.
_MAY_END_IN_SPACE = arrays.build_byte_class_table(rb"[\xc2\x80\x81\x9a]")


class Encoder:
    """Encode texts using a ``tokenizers`` definition, treating special tokens as plain text.

    A byte-level pre-tokenizer always splits where a space or LF follows non-whitespace, and where
    punctuation follows a letter or digit. The chunks between these boundaries repeat frequently,
    so their token ids are cached. Other tokenizer types encode the full texts without caching.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(tokenizer) if _is_byte_level(tokenizer) else None
        )
        self._forget()

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._forget()
        is_boundary = _find_safe_boundaries(texts.data)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = arrays.binary_array(texts.data, boundaries).dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        lengths = np.diff(self._bounds).take(cache_indices)
        ids = self._ids.take(
            arrays.concat_ranges(self._bounds.take(cache_indices), lengths)
        )
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[
                np.searchsorted(boundaries, texts.offsets)
            ],
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        match_indices = pc.index_in(self._chunks, value_set=chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))

        chunks = chunks.take(misses)
        ids, offsets = self._encode_chunks(TextBuffer.of(chunks))
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._bounds = np.concatenate([self._bounds, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_chunks(self, chunks: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks, concatenating them at guaranteed split points to reduce tokenizer inputs.

        Chunk offsets are recovered from token byte lengths, so invalid UTF-8 is replaced first.
        """
        data, offsets = TextBuffer.of(
            pa.array(_decode_texts(chunks), pa.large_string())
        )
        is_boundary, ids = _find_safe_boundaries(data), []
        for batch in arrays.chunk_by_size(np.diff(offsets), _BYTES_PER_CALL):
            inner_offsets = offsets[batch][1:]
            merged_offsets = np.r_[
                offsets[batch.start],
                inner_offsets[~is_boundary[inner_offsets]],
                offsets[batch.stop],
            ]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [_decode_texts(TextBuffer(data, merged_offsets))],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        ids = np.array(ids, np.uint32)
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes.take(ids)), offsets
        )

    def _encode_whole(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [
            encode(text, add_special_tokens=False).ids for text in _decode_texts(texts)
        ]
        return arrays.flatten_lists(pa.array(ids, pa.large_list(pa.uint32())))


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether only the byte-level regex splits text and tokens map exactly to its bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _decode_texts(texts: TextBuffer) -> list[str]:
    return [text.decode(errors="replace") for text in texts.each()]


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking where the pre-tokenizer always splits."""
    split_after, split_before, maybe_whitespace = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_CUT_AFTER, _CUT_BEFORE, _MAY_END_IN_SPACE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after[:-1] & split_before[1:]
    is_boundary[2:-1] &= maybe_whitespace[:-2] == 0
    return is_boundary
