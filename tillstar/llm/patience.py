"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import takewhile

Pair = tuple[int, int]


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing subsequence
    is kept. Matches are extended outwards from the anchors, and each remaining gap is aligned in the same way,
    since a word that is common overall is often unique within a gap.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if anchors := _find_anchors(text, text_range, template, template_range):
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            segments = [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
        else:
            segments = [(text_range, template_range)]
        pairs += anchors
        for text_range, template_range in segments:
            # Extend matches from the anchors. Extend from the start or end of the text only if there are no anchors.
            prefix = (
                _match_common_prefix(text, text_range, template, template_range)
                if text_range.start or not anchors
                else []
            )
            text_range = text_range[len(prefix) :]
            template_range = template_range[len(prefix) :]
            suffix = (
                _match_common_prefix(
                    text, text_range[::-1], template, template_range[::-1]
                )
                if text_range.stop < len(text) or not anchors
                else []
            )
            text_range = text_range[: len(text_range) - len(suffix)]
            template_range = template_range[: len(template_range) - len(suffix)]
            pairs += prefix + suffix
            if text_range and template_range and (anchors or prefix or suffix):
                gaps.append((text_range, template_range))
    return sorted(pairs)


def _match_common_prefix(
    text: Sequence[Hashable],
    text_range: range,
    template: Sequence[Hashable],
    template_range: range,
) -> list[Pair]:
    return list(
        takewhile(
            lambda pair: text[pair[0]] == template[pair[1]],
            zip(text_range, template_range),
        )
    )


def _find_unique_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    word_positions: dict[Hashable, int] = {}
    for pos in positions:
        word_positions[words[pos]] = -1 if words[pos] in word_positions else pos
    return {word: pos for word, pos in word_positions.items() if pos >= 0}


def _find_anchors(
    text: Sequence[Hashable],
    text_range: range,
    template: Sequence[Hashable],
    template_range: range,
) -> list[Pair]:
    template_positions = _find_unique_positions(template, template_range)
    candidates = [
        (pos, template_positions[word])
        for word, pos in _find_unique_positions(text, text_range).items()
        if word in template_positions
    ]
    return longest_increasing_subsequence(candidates)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
