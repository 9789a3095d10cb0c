"""Tokenize a batch of texts into words using a few vectorized passes over its bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from haulsight.llm.arrays import to_binary_array, concat_bytes, lengths_to_offsets

# Word separator bytes. Non-ASCII characters are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in the texts. Hashes are stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )[self.ids]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts on ``separators`` into ASCII-lowercased words. Null texts produce no words."""
    empty, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", separators[:1])
    )
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, separator
    )
    data, text_offsets = concat_bytes(terminated_texts)
    raw = data.tobytes()

    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(raw.translate(is_word_byte.tobytes()), bool), prepend=False
        )
    )
    starts, ends = boundaries[::2], boundaries[1::2]

    word_bytes = np.frombuffer(
        raw.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
