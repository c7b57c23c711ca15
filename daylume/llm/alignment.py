"""Banded local alignment of two word sequences."""

from collections.abc import Sequence

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    template: Sequence[str], words: Sequence[str], low: int, high: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the score of the best local alignment and its index pairs (i, j) where ``template[i] == words[j]``.

    Uses the Smith-Waterman recurrence, restricted to the diagonal band ``low <= j - i <= high``. Ties are broken in
    favour of the alignment that ends earliest in the template.
    """
    # Each cell holds a score and its traceback, a linked list of (pair, previous matches). Zero scores are not stored.
    empty_cell = best_cell = (0, None)
    prev_row = {}
    for i, template_word in enumerate(template):
        row, left_cell = {}, empty_cell
        for j in range(max(0, i + low), min(len(words), i + high + 1)):
            score, traceback = prev_row.get(j - 1, empty_cell)
            cell = (
                (score + MATCH, ((i, j), traceback))
                if words[j] == template_word
                else (score + MISMATCH, traceback)
            )
            for score, traceback in (prev_row.get(j, empty_cell), left_cell):
                if score + GAP > cell[0]:
                    cell = score + GAP, traceback
            left_cell = empty_cell
            if cell[0] > 0:
                left_cell = row[j] = cell
                if cell[0] > best_cell[0]:
                    best_cell = cell
        prev_row = row

    pairs, traceback = [], best_cell[1]
    while traceback:
        pair, traceback = traceback
        pairs.append(pair)
    return best_cell[0], pairs[::-1]
