"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_positions(source: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return the positions in ``source`` of a longest common subsequence with ``target``."""
    common = set(source) & set(target)
    positions = [position for position, value in enumerate(source) if value in common]
    left = [source[i] for i in positions]
    right = [value for value in target if value in common]
    return [positions[index] for index in _align(left, right, 0)]


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    left, right = left[prefix_len:], right[prefix_len:]
    suffix_len = _common_prefix_length(left[::-1], right[::-1])
    left, right = left[: len(left) - suffix_len], right[: len(right) - suffix_len]
    start = offset + prefix_len

    yield from range(offset, start)
    if len(left) == 1 or len(right) == 1:
        yield from [start + i for i, value in enumerate(left) if value in right][:1]
    elif left and right:
        middle = len(left) // 2
        forward_lengths = _lcs_prefix_lengths(left[:middle], right)
        backward_lengths = _lcs_prefix_lengths(left[middle:][::-1], right[::-1])[::-1]
        split_index = int(np.argmax(forward_lengths + backward_lengths))
        yield from _align(left[:middle], right[:split_index], start)
        yield from _align(left[middle:], right[split_index:], start + middle)
    yield from range(start + len(left), start + len(left) + suffix_len)


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        candidate_lengths = np.maximum(
            lengths[1:], lengths[:-1] + (right_values == value)
        )
        np.maximum.accumulate(candidate_lengths, out=lengths[1:])
    return lengths
