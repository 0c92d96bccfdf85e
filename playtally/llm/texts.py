"""Vectorized tokenization, hashing and normalization of Arrow string arrays."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.arrays import (
    offsets_from_sizes,
    mix64,
    range_sums,
    concat_ranges,
    unpack_binary_array,
)

SPACE = ord(" ")
ASCII_WHITE_SPACE = list(b" \t\n\v\f\r")

# Fibonacci hashing constant: 2**64 divided by the golden ratio, an odd number with well-mixed bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def token_hashes(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit token hashes and each text's offsets into it.

    A token is a run of UTF-8 bytes of the same class. Class 0 marks delimiters and must include the space character.
    """
    data, offsets = unpack_binary_array(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    classes = byte_classes[data]
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    is_token = classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    return _span_hashes(data, starts, ends - starts), np.searchsorted(starts, offsets)


def _span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks, so most words need only one step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(uint64_windows[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_offsets = offsets_from_sizes(tail_counts)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_spans], tail_counts) + byte_offsets,
        np.repeat(sizes[long_spans], tail_counts) - byte_offsets,
    )
    hashes[long_spans] += range_sums(tail_hashes, tail_offsets[:-1], tail_offsets[1:])
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of `width` values in O(log width) passes."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    hashes = values.astype(np.uint64)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * np.uint64(
            pow(_HASH_MULTIPLIER, current_width, 2**64)
        )
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + values[current_width:]
            current_width += 1
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and each text's offsets into it."""
    joined = str(unpack_binary_array(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets_from_sizes(
        pc.utf8_length(texts).to_numpy()
    )


class NormalizedTexts(NamedTuple):
    """Case-folded texts as flat code points, with per-text offsets and the source position of each code point."""

    codes: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    text_starts: np.ndarray

    def offsets(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Map normalized `positions` to character offsets in the original texts at `text_indices`."""
        return self.sources[positions] - self.text_starts[text_indices]


def normalize_texts(texts: pa.Array, categories: str, lead: int = 1) -> NormalizedTexts:
    """Case-fold characters in the given major Unicode `categories` and collapse runs of all others to one space.

    Each text is prefixed with `lead` spaces, and every word is followed by one space.
    """
    raw_codes, offsets = code_points(
        pc.binary_join_element_wise(" " * lead, texts.cast(pa.string()), " ", "")
    )
    lookup_table = np.full(raw_codes.max(initial=255) + 1, SPACE, np.uint32)
    for code_point in [
        *range(256),
        *np.flatnonzero(np.bincount(raw_codes[raw_codes > 255])).tolist(),
    ]:
        character = chr(code_point)
        if unicodedata.category(character)[0] in categories:
            folded = character.casefold()
            lookup_table[code_point] = ord(
                folded if len(folded) == 1 else character.lower()[0]
            )
    codes = lookup_table.take(raw_codes)
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), lead))] = True
    source_indices = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes[source_indices],
        np.searchsorted(source_indices, offsets),
        source_indices,
        offsets[:-1] + lead,
    )
