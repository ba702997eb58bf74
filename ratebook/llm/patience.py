"""Alignment of two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

Pairs = list[tuple[int, int]]


def longest_increasing_subsequence(pairs: Pairs) -> Pairs:
    """Return a longest subsequence of the sorted ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def index_word_positions(words: Sequence[str], span: range) -> dict[str, list[int]]:
    """Map each word to its positions within ``span``."""
    positions = defaultdict(list)
    for pos in span:
        positions[words[pos]].append(pos)
    return positions


def _find_anchors(
    text: Sequence[str], text_span: range, template: Sequence[str], template_span: range
) -> Pairs:
    """Return the position pairs of words that occur exactly once in each span.

    If there are none, e.g. when the text repeats a passage, use the first occurrences of the rarest shared words.
    """
    text_index = index_word_positions(text, text_span)
    template_index = index_word_positions(template, template_span)
    shared_positions = [
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    ]
    min_count = min(
        (
            len(text_hits) + len(template_hits)
            for text_hits, template_hits in shared_positions
        ),
        default=0,
    )
    return sorted(
        (text_hits[0], template_hits[0])
        for text_hits, template_hits in shared_positions
        if len(text_hits) + len(template_hits) == min_count
    )


def align(text: Sequence[str], template: Sequence[str]) -> Pairs:
    """Return the position pairs of matching words in ``text`` and ``template``, increasing in both sequences.

    Matches the longest increasing subsequence of anchors, then aligns the gaps between them in the same way.
    """
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if anchors := longest_increasing_subsequence(
            _find_anchors(text, text_span, template, template_span)
        ):
            aligned += anchors
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += filter(
                all,
                (
                    (range(a + 1, c), range(b + 1, d))
                    for (a, b), (c, d) in pairwise(boundaries)
                ),
            )
    return sorted(aligned)
