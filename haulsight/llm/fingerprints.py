"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A piece ends wherever the rolling hash of the last seven bytes falls in the lowest ``1 / block size`` of its
range, and each piece is hashed to one character. An edit changes only the characters of the pieces it
touches, so the edit distance between two signatures reflects how similar the texts are.

A repeated word or line may trigger a boundary on every repetition. Those pieces are merged up to about the block
size so that they don't dominate the signature. Signatures are never truncated.

The fingerprint format is ``block size:signature:signature at twice the block size``. The hash functions are
specific to this library, so fingerprints are not compatible with those of other tools.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from haulsight.llm.arrays import (
    HASH_MULTIPLIER,
    RollingHash,
    byte_lengths,
    concat_bytes,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
)

CONTEXT_BYTES = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64
MIN_COMMON_SUBSTRING = 7

# Each character encodes six bits of a piece's hash.
_BASE64_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_NUM_LEVELS = 27
_CHUNK_BYTES = 2**18


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text's full UTF-8 encoding. Null is treated as empty and yields ``3::``."""
    return arrow_udf(_fingerprint_batch, "string")(text)


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Score fingerprint similarity from 0 to 1, or null if either is null or malformed. See :func:`compare`."""
    return arrow_udf(_compare_batch, "double")(one, other)


def compare(one: str | None, other: str | None) -> float | None:
    """Return 1 for identical fingerprints, otherwise the best signature score at a shared block size.

    Fingerprints whose block sizes differ by more than a factor of two score 0.
    """
    left = _parse_fingerprint(one)
    right = _parse_fingerprint(other)
    if not left or not right:
        return None
    if one == other:
        return 1.0
    return max(
        (
            _score_signatures(left[size], right[size])
            for size in left.keys() & right.keys()
        ),
        default=0.0,
    )


def edit_distance(one: str, other: str) -> int:
    """Compute the insertion/deletion distance using bit-parallel LCS, with each DP row packed into an integer."""
    one, other = sorted((one, other), key=len)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(one):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(one)) - 1
    for char in other:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(other) - len(one) + 2 * unmatched.bit_count()


def _parse_fingerprint(fingerprint_text: str | None) -> dict[int, str]:
    size, *signatures = (fingerprint_text or "").split(":")
    is_valid = len(signatures) == 2 and size.isdecimal() and len(size) < 20
    return {int(size): signatures[0], 2 * int(size): signatures[1]} if is_valid else {}


def _score_signatures(one: str, other: str) -> float:
    """Return the normalized edit similarity, or 0 if the signatures have no sufficiently long common substring.

    Unrelated signatures share a fifth of their characters by chance, but rarely a contiguous run.
    """
    min_length = min(MIN_COMMON_SUBSTRING, max(2, min(len(one), len(other)) // 3))
    if not any(
        one[start : start + min_length] in other
        for start in range(len(one) - min_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(one, other) / (len(one) + len(other))


def _compare_batch(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(map(compare, ones.to_pylist(), others.to_pylist()), pa.float64())


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    hasher = RollingHash()
    fingerprints = []
    for rows in slice_by_weight(byte_lengths(texts), _CHUNK_BYTES):
        data, offsets = concat_bytes(texts[rows])
        hasher.load(data)
        fingerprints.extend(_fingerprint_block(hasher, offsets))
    return pa.array(fingerprints, pa.string())


def _fingerprint_block(hasher: RollingHash, offsets: np.ndarray) -> list[str]:
    """Choose a block size and compute the fingerprint for each text loaded into ``hasher``.

    Level ``k`` corresponds to block size ``3 * 2**k``. A trigger at one level is also a trigger at all lower levels.
    Each text starts at the lowest level at which a full signature would cover it. The level is decreased while
    the pieces fill less than half a signature, which happens with repetitive text.
    """
    block_sizes = MIN_BLOCK_SIZE << np.arange(_NUM_LEVELS)
    thresholds = np.uint64(2**64 - 1) // block_sizes.astype(np.uint64)
    window_hashes = hasher.windows(CONTEXT_BYTES)
    levels = np.searchsorted(block_sizes * SIGNATURE_LENGTH, np.diff(offsets)).tolist()
    sizes, fine_ends, coarse_ends = [], [], []
    for start, end, level in zip(offsets[:-1].tolist(), offsets[1:].tolist(), levels):
        # A trigger at the last byte is redundant, since the end of the text always closes a piece.
        text_hashes = window_hashes[start : max(start, end - CONTEXT_BYTES)]
        while (
            len(triggers := (text_hashes <= thresholds[level]).nonzero()[0])
            < SIGNATURE_LENGTH // 2
            and level
        ):
            level -= 1
        ends = triggers + (start + CONTEXT_BYTES)
        sizes.append(MIN_BLOCK_SIZE << level)
        fine_ends.append(ends)
        coarse_ends.append(ends[text_hashes[triggers] <= thresholds[level + 1]])
    signatures = (
        _build_signatures(hasher, offsets, ends, n * np.array(sizes))
        for n, ends in ((1, fine_ends), (2, coarse_ends))
    )
    return [":".join(parts) for parts in zip(map(str, sizes), *signatures)]


def _build_signatures(
    hasher: RollingHash,
    offsets: np.ndarray,
    triggers: list[np.ndarray],
    block_sizes: np.ndarray,
) -> list[str]:
    """Build a signature covering each full text, with one character per piece."""
    counts = np.array([len(ends) for ends in triggers])
    piece_offsets = lengths_to_offsets(counts + 1)
    bounds = np.empty(piece_offsets[-1] + 1, np.int64)
    bounds[piece_offsets] = offsets
    bounds[concat_ranges(piece_offsets[:-1] + 1, counts)] = np.concatenate(triggers)
    is_start = _is_piece_start(
        hasher, bounds, np.repeat(np.arange(len(counts)), counts + 1), block_sizes
    )
    bounds = bounds[np.append(is_start, True)]
    piece_offsets = lengths_to_offsets(is_start)[piece_offsets]

    characters = (
        np.frombuffer(_BASE64_ALPHABET, np.uint8)[
            _hash_pieces(hasher, bounds) >> np.uint64(58)
        ]
        .tobytes()
        .decode()
    )
    spans = zip(
        piece_offsets[:-1].tolist(),
        piece_offsets[1:].tolist(),
        np.diff(offsets).tolist(),
    )
    return [characters[start:end] if n_bytes else "" for start, end, n_bytes in spans]


def _hash_pieces(hasher: RollingHash, bounds: np.ndarray) -> np.ndarray:
    return (
        hasher.spans(bounds[:-1], bounds[1:]) + np.diff(bounds).view(np.uint64)
    ) * np.uint64(HASH_MULTIPLIER)


def _is_piece_start(
    hasher: RollingHash, bounds: np.ndarray, texts: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the spans between ``bounds`` that start a new piece instead of extending the previous one.

    A span is a repeat if it equals a span of the same text that starts at most one block size earlier.
    Consecutive repeats are merged if they start in the same block, measured from the first repeat in the run.
    """
    starts = bounds[:-1]
    hashes = _hash_pieces(hasher, bounds)
    block_sizes = block_sizes[texts]
    order = np.argsort(hashes, kind="stable")
    earlier, later = order[:-1], order[1:]
    is_match = (hashes[earlier] == hashes[later]) & (texts[earlier] == texts[later])
    is_repeat = np.zeros(len(starts), bool)
    is_repeat[later] = is_match & (
        starts[later] - starts[earlier] <= block_sizes[later]
    )
    continues_run = is_repeat & np.append(False, is_repeat[:-1])
    block_ids = (
        starts - np.maximum.accumulate(np.where(continues_run, 0, starts))
    ) // block_sizes
    return ~continues_run | (np.diff(block_ids, prepend=0) > 0)
