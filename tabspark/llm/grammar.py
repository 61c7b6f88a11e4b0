"""Re-Pair grammar compression (Larsson and Moffat 2000) for id sequences, with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from tabspark.llm.texts import lengths_to_offsets, run_starts
from tabspark.plans.batches import splitmix64

# A rule is stored as two symbols and a length, so it only saves space when used at least four times.
MIN_PAIR_FREQUENCY = 4
MAGIC = b"RPG1"
# Element count and bit width of a bit-packed array of unsigned integers.
_ARRAY_HEADER = "<IB"


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Terminal s maps to the id ``alphabet[s]``; higher symbols are rules that expand to a pair.

    ``rule_lengths`` holds the number of ids each rule expands to, and ``sequence`` is the compressed input.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_frequency: int = MIN_PAIR_FREQUENCY) -> Grammar:
        """Build a grammar by replacing frequent pairs until no new rule would be used ``min_frequency`` times.

        Each iteration replaces many pairs at once, skipping occurrences that overlap a more frequent pair.
        The symbols of an infrequent pair can never be merged later, so those positions are not recounted.
        """
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
        left = np.zeros(0, np.int32)
        right = np.zeros(0, np.int32)
        lengths = np.ones(len(alphabet), np.int32)
        positions = np.arange(max(len(ids) - 1, 0))
        while len(positions):
            positions, pair_ranks = _find_frequent_pairs(
                sequence, positions, len(lengths), min_frequency
            )
            selected = np.flatnonzero(
                _select_non_overlapping_pairs(positions, pair_ranks)
            )
            is_rule = np.bincount(pair_ranks[selected]) >= min_frequency
            selected = selected[is_rule[pair_ranks[selected]]]
            if not len(selected):
                break
            merge_positions = positions[selected]
            rules = (np.cumsum(is_rule) - 1)[pair_ranks[selected]]
            rule_positions = np.zeros(np.count_nonzero(is_rule), np.int64)
            rule_positions[rules] = merge_positions
            new_left = sequence[rule_positions]
            new_right = sequence[rule_positions + 1]
            sequence[merge_positions] = len(lengths) + rules
            left = np.concatenate([left, new_left])
            right = np.concatenate([right, new_right])
            lengths = np.concatenate([lengths, lengths[new_left] + lengths[new_right]])
            sequence = np.delete(sequence, merge_positions + 1)
            # Shift each remaining position left by the number of merges before it.
            positions = np.delete(positions - np.arange(len(positions)), selected)
            positions += np.arange(len(positions))
        return cls(alphabet, left, right, lengths[len(alphabet) :], sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int32), self.rule_lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        stop = int(offsets[-1] if stop is None else min(stop, offsets[-1]))
        if start >= stop:
            return np.zeros(0, np.int32)
        symbol_slice = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        )
        symbols = self.sequence[symbol_slice]
        positions = offsets[symbol_slice] - start
        terminals = np.zeros(stop - start, np.int32)
        while len(symbols):
            if len(terminals) < offsets[-1]:
                overlaps = (positions < len(terminals)) & (
                    positions + lengths[symbols] > 0
                )
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            # Any nonterminal written here is overwritten by its first terminal in a later iteration.
            terminals[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rules = symbols[nonterminal_indices] - n_terminals
            positions = positions[nonterminal_indices]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return self.alphabet.astype(np.int32)[terminals]

    def to_bytes(self) -> bytes:
        """Serialize as ``RPG1`` plus the five arrays in order, each as count, bit width and bits (little-endian)."""
        arrays = (
            self.alphabet,
            self.left,
            self.right,
            self.rule_lengths,
            self.sequence,
        )
        return MAGIC + b"".join(map(_pack_bits, arrays))

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("These bytes are not a stored grammar")
        arrays, offset = [], len(MAGIC)
        for _ in range(5):
            count, width = struct.unpack_from(_ARRAY_HEADER, data, offset)
            offset += struct.calcsize(_ARRAY_HEADER)
            packed = np.frombuffer(data, np.uint8, (count * width + 7) // 8, offset)
            arrays.append(_unpack_bits(packed, count, width))
            offset += len(packed)
        return cls(*arrays)


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int, min_frequency: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of frequent pairs and the rank of the pair at each. More frequent pairs rank higher."""
    keys = sequence[positions].astype(np.int64) * n_symbols + sequence[1:][positions]
    index_bits = len(positions).bit_length()
    if (n_symbols**2).bit_length() + index_bits < 64:
        # sort is several times faster than argsort, so pack the index into the low bits of the key.
        keys <<= index_bits
        keys |= np.arange(len(positions))
        keys.sort()
        order = keys & (2**index_bits - 1)
        keys = keys >> index_bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    group_starts = np.flatnonzero(run_starts(keys))
    counts = np.diff(group_starts, append=len(keys))
    frequent = np.flatnonzero(counts >= min_frequency)
    # Break ties pseudorandomly so that a long repeat shrinks by a third per iteration.
    priority = counts[frequent] << 24 | (
        splitmix64(keys[group_starts[frequent]]) >> np.uint64(40)
    ).astype(np.int64)
    ranks = np.zeros(len(counts), np.int32)
    ranks[frequent[np.argsort(priority, kind="stable")]] = np.arange(
        1, len(frequent) + 1
    )
    pair_ranks = np.empty(len(positions), np.int32)
    pair_ranks[order] = np.repeat(ranks, counts)
    ranked_indices = np.flatnonzero(pair_ranks)
    return positions[ranked_indices], pair_ranks[ranked_indices]


def _select_non_overlapping_pairs(
    positions: np.ndarray, pair_ranks: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that outrank those they overlap. In a run of one symbol, select every other pair."""
    is_adjacent = positions[1:] - positions[:-1] == 1
    is_selected = np.ones(len(positions), bool)
    is_selected[1:] &= ~(is_adjacent & (pair_ranks[:-1] > pair_ranks[1:]))
    is_selected[:-1] &= ~(is_adjacent & (pair_ranks[1:] > pair_ranks[:-1]))
    repeats = np.flatnonzero(is_adjacent & (pair_ranks[1:] == pair_ranks[:-1])) + 1
    run_start = np.maximum.accumulate(
        np.where(run_starts(repeats - np.arange(len(repeats))), repeats - 1, 0)
    )
    is_selected[repeats[(repeats - run_start) % 2 == 1]] = False
    return is_selected


def _pack_bits(values: np.ndarray) -> bytes:
    width = max(int(values.max(initial=0)).bit_length(), 1)
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)[:, :width]
    return (
        struct.pack(_ARRAY_HEADER, len(values), width)
        + np.packbits(bits.ravel(), bitorder="little").tobytes()
    )


def _unpack_bits(packed: np.ndarray, count: int, width: int) -> np.ndarray:
    int64_windows = np.ndarray(
        len(packed) + 1,
        "<i8",
        np.concatenate([packed, np.zeros(8, np.uint8)]),
        strides=1,
    )
    bit_offsets = np.arange(count) * width
    return (
        (int64_windows[bit_offsets >> 3] >> (bit_offsets & 7)) & (2**width - 1)
    ).astype(np.int32)
