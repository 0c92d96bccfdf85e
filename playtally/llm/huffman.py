"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

import numpy as np

from playtally.llm.arrays import offsets_from_sizes, find_run_starts

# A code must fit in a four-byte read that starts with up to seven bits of preceding codes.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most `max_bits`, with 0 for symbols that never occur.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When counts are tied, the
    smaller symbol may get the longer code. If only one symbol occurs, it gets a one-bit code.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(symbols)} symbols cannot be given codes of at most {max_bits} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    cumulative_leaf_counts, weights = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[symbols], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        cumulative_leaf_counts.append(offsets_from_sizes(order < len(symbols)))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(symbols) - 2, len(symbols))
    for leaf_counts in reversed(cumulative_leaf_counts):
        lengths[symbols[: leaf_counts[n_selected]]] += 1
        n_selected = 2 * (n_selected - leaf_counts[n_selected])
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given `lengths`. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        padding_bits = self.width - self.lengths[symbols]
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = offsets_from_sizes(1 << padding_bits)[:-1] >> padding_bits
        # Decoding lookup table: maps each `width`-bit pattern to the symbol whose code is its prefix.
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[: (1 << padding_bits).sum()] = np.repeat(symbols, 1 << padding_bits)

    def encode(self, symbols: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """Encode `symbols` MSB first, returning the bytes and the starting bit offset of every `block` symbols."""
        offsets = offsets_from_sizes(self.lengths.take(symbols))
        word_indices = offsets[:-1] >> 5
        # Shift each code into a 64-bit window starting at its 32-bit word. Codes do not overlap, so addition acts as OR.
        shifted_codes = self.codes.take(symbols) << (
            (word_indices << 5) + 64 - offsets[1:]
        ).view(np.uint64)
        word_pairs = np.add.reduceat(shifted_codes, find_run_starts(word_indices))
        words = np.zeros(len(word_pairs) + 1, np.uint64)
        words[:-1] = word_pairs >> 32
        words[1:] += word_pairs & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:block],
        )

    def decode(
        self, data: bytes, block_offsets: np.ndarray, block: int, count: int
    ) -> np.ndarray:
        """Decode the first `count` symbols from the blocks that start at the bit offsets `block_offsets`.

        Blocks are independent, so they are decoded in lockstep, with one table lookup per symbol.
        """
        n_steps = min(block, count)
        padded = data + bytes(n_steps * self.width // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        offsets = np.array(block_offsets, np.int64)
        symbols = np.zeros((n_steps, len(block_offsets)), np.uint32)
        for step in range(n_steps):
            patterns = windows.take(offsets >> 3) >> (
                32 - self.width - (offsets & 7)
            ) & (len(self.table) - 1)
            symbols[step] = self.table.take(patterns)
            offsets += self.lengths.take(symbols[step])
        return symbols.T.ravel()[:count]
