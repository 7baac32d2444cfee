"""Minimum edit distance between a pattern and any substring of a text.

Both distance functions implement the bit-parallel algorithm from Myers, "A Fast Bit-Vector Algorithm for Approximate
String Matching Based on Dynamic Programming" (1999). Each column of the distance matrix is encoded as two bit vectors:
the rows with a vertical delta of +1 (``v_pos``) and those with a vertical delta of -1 (``v_neg``).
"""

from collections.abc import Iterable

import numpy as np

from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

Bits = int | np.ndarray


def build_character_masks(pattern: str) -> dict[str, int]:
    """Map each character of ``pattern`` to a bitmask of its positions."""
    masks = dict.fromkeys(pattern, 0)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum substring edit distance for one non-empty pattern of any length."""
    masks = build_character_masks(pattern)
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for character in text:
        v_pos, v_neg, increment, decrement = _next_column(
            masks.get(character, 0), v_pos & full_mask, v_neg, last_row
        )
        distance += increment - decrement
        min_distance = min(min_distance, distance)
    return min_distance


def substring_distances(
    lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the distances for a batch of patterns of 1 to 64 characters, each matched against its own text.

    ``match_masks`` yields one array per text position, holding each pattern's mask for its text's character there.
    """
    distances = min_distances = lengths.astype(np.uint64)
    last_rows = distances - 1
    v_neg = np.zeros_like(distances)
    v_pos = ~v_neg
    for match_mask in match_masks:
        v_pos, v_neg, increment, decrement = _next_column(
            match_mask, v_pos, v_neg, last_rows
        )
        distances = distances + increment - decrement
        min_distances = np.minimum(min_distances, distances)
    return min_distances


def _next_column(
    match_mask: Bits, v_pos: Bits, v_neg: Bits, last_row: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical deltas, and whether its last row increased or decreased by one."""
    diagonal_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diagonal_zero | v_pos)
    h_neg = v_pos & diagonal_zero
    h_pos_shifted = h_pos << 1
    v_pos = (h_neg << 1) | ~(diagonal_zero | h_pos_shifted)
    return (
        v_pos,
        h_pos_shifted & (match_mask | v_neg),
        (h_pos >> last_row) & 1,
        (h_neg >> last_row) & 1,
    )
