"""A log-frequency Bloom filter (Talbot and Osborne 2007), partitioned into 512-byte blocks.

Each count is quantised to its bit length, and its key is inserted once per level up to that code.
A lookup probes successive levels until the first miss. It never underestimates the code and
overestimates it about 1% of the time. All bits for a key fall in one block and are derived from a
short fingerprint, so shards of blocks can be built and probed independently, and shuffling a key
to its shard takes four bytes. Fingerprint collisions add one error per 25,000 keys.
"""

from __future__ import annotations

import numpy as np

from monthcast.llm.batches import GOLDEN_GAMMA, change_mask, mix64

BLOCK_WORDS = 64
BLOCK_BYTES = 8 * BLOCK_WORDS
_FINGERPRINT_BITS = 23
_FINGERPRINT_MASK = np.uint64((1 << _FINGERPRINT_BITS) - 1)
SHARD_BLOCKS = 1 << (32 - _FINGERPRINT_BITS)
_BITS_PER_INSERT = 12
_BITS_SET = 5
_MAX_CODE = 63
_PATTERN_BITS = 14


def _generate_bit_patterns() -> np.ndarray:
    """Precompute masks with ``_BITS_SET`` bits set, as a lookup is cheaper than sampling bits."""
    sort_keys = mix64(
        np.arange(64 << _PATTERN_BITS, dtype=np.uint64) + GOLDEN_GAMMA
    ).reshape(-1, 64)
    bits = sort_keys.argpartition(_BITS_SET)[:, :_BITS_SET].astype(np.uint64)
    return np.bitwise_or.reduce(np.uint64(1) << bits, axis=1)


_BIT_PATTERNS = _generate_bit_patterns()


def quantise(counts: np.ndarray) -> np.ndarray:
    """Encode each count as its bit length: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1]


def dequantise(codes: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each code represents."""
    midpoints = np.append(0, (3 * 2.0 ** np.arange(_MAX_CODE) - 1) / 2)
    return midpoints[codes]


def required_blocks(n_inserts: int) -> int:
    """Return the number of blocks needed for ``n_inserts`` insertions (the sum of all codes)."""
    return n_inserts * _BITS_PER_INSERT // (8 * BLOCK_BYTES) + 2


def block_indices(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return each key's block index. Keys are range-partitioned, which preserves their order."""
    return (keys // np.uint64((1 << 64) // n_blocks + 1)).view(np.int64)


def key_addresses(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Pack each key's block index and fingerprint, all that the filter needs, into one integer."""
    return block_indices(keys, n_blocks) << _FINGERPRINT_BITS | (
        keys & _FINGERPRINT_MASK
    ).view(np.int64)


def split_by_shard(
    sorted_addresses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sorted addresses into distinct shard IDs, shard-local addresses and shard offsets."""
    shards = sorted_addresses >> 32
    starts = np.flatnonzero(change_mask(shards))
    return (
        shards[starts],
        sorted_addresses.astype(np.int32),
        np.append(starts, len(shards)),
    )


def unpack_shard_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``split_by_shard`` addresses into shard-local blocks and keys to insert or probe."""
    addresses = addresses.view(np.uint32).astype(np.int64)
    return addresses >> _FINGERPRINT_BITS, addresses.view(np.uint64)


def insert(
    table: np.ndarray, blocks: np.ndarray, keys: np.ndarray, codes: np.ndarray
) -> None:
    """Insert each key's code into its block (a row of ``table``), in place."""
    for level in range(1, int(codes.max(initial=0)) + 1):
        is_active = codes >= level
        blocks = blocks[is_active]
        keys = keys[is_active]
        codes = codes[is_active]
        np.bitwise_or.at(
            table.reshape(-1), *_word_indices_and_masks(blocks, keys, level)
        )


def probe(table: np.ndarray, blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's code by testing successive levels in its block (a row of ``table``)."""
    codes = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for level in range(1, _MAX_CODE + 1):
        word_indices, masks = _word_indices_and_masks(blocks, keys, level)
        hits = np.flatnonzero(table.take(word_indices) & masks == masks)
        if not len(hits):
            break
        blocks = blocks[hits]
        keys = keys[hits]
        active_indices = active_indices[hits]
        codes[active_indices] = level
    return codes


def _word_indices_and_masks(
    blocks: np.ndarray, keys: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in the flattened table and its bitmask at the given level."""
    hashes = mix64(
        (keys & _FINGERPRINT_MASK) + np.uint64(level * int(GOLDEN_GAMMA) % (1 << 64))
    ).view(np.int64)
    word_indices = blocks * BLOCK_WORDS + (hashes >> _PATTERN_BITS & BLOCK_WORDS - 1)
    return word_indices, _BIT_PATTERNS[hashes & len(_BIT_PATTERNS) - 1]
