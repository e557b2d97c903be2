"""A deterministic finite automaton that accepts exactly the token sequences BPE can produce.

See Berglund, Martens and van der Merwe (2024), *Constructing a BPE Tokenization DFA*. The automaton
starts as a single state with a self-loop for every character. Each merge of ``left`` and ``right``
then adds an arc for the merged token with the same target as ``right``, and a new target state for
``left``, which is a copy of its previous target without the arc for ``right``.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence

import ahocorasick

Merge = tuple[int, int, int]

_START_STATE = 0

# Each state's bitmap of missing arcs is split into copy-on-write pages of this many bits.
_PAGE_BITS = 512


class TokenAutomaton:
    """Transition tables built from ``merges``: (left, right, merged) token ids in priority order.

    ``alphabet`` maps the id of each base token (one that no merge produces) to its character.
    """

    def __init__(self, alphabet: Mapping[int, str], merges: Sequence[Merge]):
        token_strings = _build_token_strings(alphabet, merges)
        columns, mask_widths = _assign_table_columns(alphabet, merges)
        pages = [0]
        rows = [array("I", [0] * (len(columns) // _PAGE_BITS + 1))]
        targets = dict.fromkeys(alphabet, _START_STATE)
        for (left, right, merged), width in zip(merges, mask_widths, strict=True):
            page, bit = divmod(columns[right], _PAGE_BITS)
            # If earlier merges made this pair unreachable, the merged token gets no arc.
            if left in targets and right in targets:
                if not pages[rows[targets[left]][page]] >> bit & 1:
                    rows.append(
                        _copy_row_without_arcs(
                            rows[targets[left]], pages, columns[right], width
                        )
                    )
                    targets[merged] = targets[right]
                    targets[left] = len(rows) - 1

        self._pages = pages
        self._rows = {state: rows[state] for state in {_START_STATE, *targets.values()}}
        self._arcs = ahocorasick.Automaton()
        for token, target in targets.items():
            page_and_bit = divmod(columns[token], _PAGE_BITS)
            self._arcs.add_word(
                token_strings[token],
                (token, len(token_strings[token]), target, *page_and_bit),
            )
        self._arcs.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids on the unique path that matches ``word``, found in a single pass.

        Among the arcs whose label ends at a given character, exactly one is a valid transition
        from the state reached at the start of that label.
        """
        pages, rows = self._pages, self._rows
        prefix_rows = [rows[_START_STATE]]
        prefix_arcs = []
        for match_end, arc in self._arcs.iter(word):
            if match_end == len(prefix_arcs):
                _, length, target, page, bit = arc
                if not pages[prefix_rows[-length][page]] >> bit & 1:
                    prefix_rows.append(rows[target])
                    prefix_arcs.append(arc)
        tokens, end = [], len(word)
        while end:
            token, length = prefix_arcs[end - 1][:2]
            tokens.append(token)
            end -= length
        return tokens[::-1]


def _build_token_strings(
    alphabet: Mapping[int, str], merges: Sequence[Merge]
) -> dict[int, str]:
    token_strings = dict(alphabet)
    for left, right, merged in merges:
        if (
            left not in token_strings
            or right not in token_strings
            or merged in token_strings
        ):
            raise ValueError("each merge must make a new token out of two earlier ones")
        token_strings[merged] = token_strings[left] + token_strings[right]
    return token_strings


def _assign_table_columns(
    alphabet: Mapping[int, str], merges: Sequence[Merge]
) -> tuple[dict, list[int]]:
    """Return each token's table column, and the number of columns each merge masks in its state.

    A merged token inherits the arcs that its left token has at the time of the merge. Its column
    follows the left token's, later merges first, so a token and its descendants are contiguous.
    """
    subtree_sizes = dict.fromkeys([*alphabet, *(merged for _, _, merged in merges)], 1)
    offsets, mask_widths = {}, []
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        mask_widths.append(subtree_sizes[right])
    columns, next_column = {}, 0
    for base_token in alphabet:
        columns[base_token], next_column = (
            next_column,
            next_column + subtree_sizes[base_token],
        )
    for left, _, merged in merges:
        columns[merged] = columns[left] + offsets[merged]
    return columns, mask_widths[::-1]


def _copy_row_without_arcs(
    row: array, pages: list[int], start: int, width: int
) -> array:
    """Copy ``row`` and mask ``width`` columns from ``start``. Appends new pages to ``pages``."""
    new_row, end = row[:], start + width
    for page in range(start // _PAGE_BITS, (end - 1) // _PAGE_BITS + 1):
        low = max(start - page * _PAGE_BITS, 0)
        high = min(end - page * _PAGE_BITS, _PAGE_BITS)
        pages.append(pages[row[page]] | (1 << high) - (1 << low))
        new_row[page] = len(pages) - 1
    return new_row
