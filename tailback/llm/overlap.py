"""What two short lists of words have in common. This runs inside a task."""

from collections import defaultdict
from collections.abc import Hashable, Sequence


def _build_match_masks(item: Sequence[Hashable], text: Sequence[Hashable]) -> list[int]:
    """For each word of `text`, the positions at which `item` has it, as bits."""
    positions = defaultdict(int)
    for at, word in enumerate(item):
        positions[word] |= 1 << at
    return [positions.get(word, 0) for word in text]


def _lcs_length(size: int, occurrences: list[int]) -> int:
    unmatched = everything = (1 << size) - 1
    for matches in filter(None, occurrences):
        gained = unmatched & matches
        unmatched = ((unmatched + gained) | (unmatched - gained)) & everything
    return size - unmatched.bit_count()


def common_subsequence(item: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """The length of the longest common subsequence, with one row of the table as bits."""
    return _lcs_length(len(item), _build_match_masks(item, text))


def windowed_lcs_length(item: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """The longest common subsequence within any part of `text` that is twice as long as `item`.

    In a longer part, the common words of a language line up by chance.
    """
    width, step = 2 * len(item), len(item) // 4 + 1
    starts = range(0, max(len(text) - width, 0) + step, step)
    occurrences = _build_match_masks(item, text)
    return max(
        _lcs_length(len(item), occurrences[start : start + width]) for start in starts
    )


def common_run(item: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """The length of the longest run of words that both hold without a gap.

    Two common runs that touch or overlap make a longer one, so the length can double in a step.
    """
    ends = {at: bits for at, bits in enumerate(_build_match_masks(item, text)) if bits}
    length = step = 1 if ends else 0
    while step:
        joined = (
            (at, bits & ends.get(at - step, 0) << step) for at, bits in ends.items()
        )
        if longer := {at: bits for at, bits in joined if bits}:
            ends, length, step = longer, length + step, 2 * step
        else:
            step //= 2
    return length
