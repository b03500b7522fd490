"""Vectorized text processing on flat NumPy arrays of bytes, words and hashes."""

from __future__ import annotations

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dealscope.llm.batches import to_objects

# Odd multipliers with well-distributed bits: 2^64 divided by the golden ratio, and the first SplitMix64 multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """A batch of dictionary-encoded texts. Text i has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as ``bytes`` objects."""
        return to_objects(self.vocabulary.cast(pa.binary()))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings(), repeat(seed)), np.uint64
        )[self.codes]

    def padded(self, pad_width: np.ndarray | int) -> TokenizedTexts:
        """Right-pad each text with ``pad_width`` empty words."""
        ends = np.repeat(self.offsets[1:], pad_width)
        vocabulary = pa.concat_arrays([self.vocabulary, pa.array([""])])
        return TokenizedTexts(
            vocabulary,
            np.insert(self.codes, ends, len(self.vocabulary)),
            counts_to_offsets(self.counts + pad_width),
        )

    def lists(self, mask: np.ndarray) -> pa.ListArray:
        """Return the words selected by ``mask``, as one list per text."""
        offsets = counts_to_offsets(mask)[self.offsets].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.vocabulary.take(self.codes[mask]))


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Tokenize on ASCII whitespace (U+0009 to U+000D and U+0020). ``lower`` lowercases only A to Z."""
    texts = texts.cast(pa.string()).fill_null("")
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = tokens.offsets.to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each element of a flat array to the index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` per text. Summation is sequential, so results are bit-identical regardless of batching."""
    return np.bincount(
        offsets_to_text_indices(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise into an order-sensitive hash."""
    mixed = first * GOLDEN_RATIO_64 + second
    mixed ^= mixed >> 32
    mixed *= SPLITMIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of sliding windows of ``size`` elements within each text, and their per-text offsets."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    window_offsets = counts_to_offsets(counts)
    return (
        np.arange(window_offsets[-1])
        + np.repeat(offsets[:-1] - window_offsets[:-1], counts),
        window_offsets,
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window ``hashes[i:i + size]``, doubling the covered length at each step."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        hashes = combine(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
