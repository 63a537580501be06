"""Vectorised 64-bit hashing of words and n-grams in Arrow batches, with no per-word Python objects."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()
CHUNK_BYTES = 1 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
# Non-ASCII punctuation and spaces from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[change_mask(values)]


def to_signed(hashes: np.ndarray) -> pa.Array:
    """Reinterpret unsigned hashes as Spark's signed longs."""
    return pa.array(hashes.view(np.int64))


def to_unsigned(longs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret Spark's signed longs as unsigned hashes."""
    return np.asarray(longs, np.int64).view(np.uint64)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``size`` bytes in ``column``, to limit memory usage."""
    for batch in batches:
        starts = lengths_to_offsets(
            np.asarray(pc.binary_length(batch[column]).fill_null(0))
        )[:-1]
        chunk_starts = np.flatnonzero(change_mask(starts // size)).tolist()
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


class WordBatch(NamedTuple):
    """A batch of tokenised texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.

    ``data`` holds the concatenated texts, each prefixed with one space.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte blocks."""
        block_offsets = lengths_to_offsets((self.lengths + 7) >> 3)
        word_idx = offsets_to_row_indices(block_offsets)
        byte_pos = (np.arange(len(word_idx)) - block_offsets[word_idx]) << 3
        block_hashes = _block_hashes(
            self._octets()[self.starts[word_idx] + byte_pos],
            self.lengths[word_idx] - byte_pos,
        )
        return np.diff(
            np.cumsum(block_hashes)[block_offsets[1:] - 1], prepend=np.uint64(0)
        )

    def stem_hashes(self, sizes: Iterable[int]) -> list[np.ndarray]:
        """Hash the words truncated to each prefix length in ``sizes`` (at most eight bytes)."""
        prefixes = self._octets()[self.starts]
        return [
            ~_block_hashes(prefixes, np.minimum(self.lengths, size)) for size in sizes
        ]

    def _octets(self) -> np.ndarray:
        """Return a sliding-window view that reads a uint64 at each byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)


def _block_hashes(blocks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    remaining = remaining_bytes.view(np.uint64)
    excess_bits = np.uint64(64) - np.minimum(remaining << np.uint64(3), np.uint64(64))
    return mix64((blocks << excess_bits) + remaining * GOLDEN_GAMMA)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, keep_case: bool = False
) -> WordBatch:
    """Split texts on separator bytes, lowercasing ASCII by default. Null texts yield no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    empty = pa.scalar(b"", texts.type)
    space = pa.scalar(b" ", texts.type)
    padded, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(empty, texts, space)
    )
    data = (padded.tobytes() if keep_case else padded.tobytes().lower()) + b" " * 8
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    return WordBatch(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def split_normalized_words(texts: pa.Array) -> WordBatch:
    """Tokenise texts in any script, ignoring case and punctuation. Texts must be valid UTF-8."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return split_words(normalized, WHITESPACE_AND_PUNCTUATION)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of every ``width``-word shingle within a text.

    A non-empty text with fewer than ``width`` words yields a single shingle of all its words.
    """
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:] * (remaining_words[:-shift] > shift)
    is_start = remaining_words >= width
    is_start[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(is_start)
    return mix64(combined[starts]), starts


class HashIndex:
    """Hash lookup in a sorted array, with a prefilter on leading bits to reject most misses early."""

    _SHIFT = np.uint64(64 - 22)

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._possible = np.zeros(1 << 22, bool)
        self._possible[keys >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and the indices of the keys they match."""
        candidates = np.flatnonzero(
            self._possible[(hashes >> self._SHIFT).view(np.int64)]
        )
        slots = np.searchsorted(self._keys, hashes[candidates]).clip(
            max=len(self._keys) - 1
        )
        is_match = self._keys[slots] == hashes[candidates]
        return candidates[is_match], slots[is_match]
