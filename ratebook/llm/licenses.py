"""License detection by aligning documents against templates with the patience diff algorithm."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, when
from pyspark.sql.pandas.types import from_arrow_schema

from ratebook.llm.corpus import sanitize_text
from ratebook.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from ratebook.llm.patience import align, index_word_positions

_WORD_RE = re.compile(r"[^\W_]+")
# Up to this many words after an opening can match the rest of the license by chance, e.g. "The software is".
_SPURIOUS_MATCH_WORDS = 3
_MATCH_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def _lower(text: str) -> str:
    """Lowercase ``text``, preserving offsets. Dotted capital I is the only letter that would expand to two."""
    return text.replace("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "i").lower()


class _Pattern(NamedTuple):
    """A tokenized template: the ``words`` used for detection, their counts (``stock``) and the remainder (``rest``)."""

    license_id: str
    words: list[str]
    stock: Counter
    required: set[str]
    rest: list[str]

    @classmethod
    def of(cls, template: LicenseTemplate) -> "_Pattern":
        all_words = _WORD_RE.findall(_lower(template.wording))
        required = set(_WORD_RE.findall(_lower(template.required)))
        words = _WORD_RE.findall(_lower(template.opening)) or all_words
        if words != all_words[: len(words)]:
            raise ValueError(
                f"A template of {template.license_id} must start with its opening"
            )
        if not required or not required <= set(words):
            raise ValueError(
                f"A template of {template.license_id} must require some of its own words"
            )
        return cls(
            template.license_id,
            words,
            Counter(words),
            required,
            all_words[len(words) :],
        )

    @property
    def max_gap(self) -> int:
        """Maximum run of unmatched words in a match, scaled to allow a name in a notice but not a short statement."""
        return len(self.words) // 4

    def is_met_by(self, words: list[str], min_words: float) -> bool:
        """Check that ``words`` has all required words and at least ``min_words`` template words, in any order."""
        return (
            len(words) >= min_words
            and self.required <= set(words)
            and (Counter(words) & self.stock).total() >= min_words
        )


def _split_on_gaps(positions: list[int], max_gap: int) -> Iterator[list[int]]:
    """Split sorted ``positions`` into runs wherever more than ``max_gap`` positions are skipped."""
    split_points = (
        i
        for i in range(1, len(positions))
        if positions[i] - positions[i - 1] > max_gap + 1
    )
    return (
        positions[start:end]
        for start, end in pairwise([0, *split_points, len(positions)])
    )


def _find_alignments(
    words: list[str],
    word_positions: dict[str, list[int]],
    pattern: _Pattern,
    min_words: float,
) -> Iterator[list[int]]:
    """Yield the positions of each alignment with at least ``min_words`` words, all required words and no large gaps.

    Only regions dense in template words are aligned. Long regions are processed in overlapping windows, which keeps
    anchor words unique when a text has many notices and keeps the cost linear in the text length.
    """
    hits = sorted(pos for word in pattern.stock for pos in word_positions.get(word, ()))
    pattern_length = len(pattern.words)
    for region in _split_on_gaps(hits, pattern.max_gap):
        for start in range(0, len(region), pattern_length // 4 + 1):
            window = region[start : start + pattern_length + pattern_length // 2]
            window_words = [words[pos] for pos in window]
            if pattern.is_met_by(window_words, min_words):
                aligned_positions = [
                    window[window_idx]
                    for window_idx, _ in align(window_words, pattern.words)
                ]
                for run in _split_on_gaps(aligned_positions, pattern.max_gap):
                    if pattern.is_met_by([words[pos] for pos in run], min_words):
                        yield run


def _extend_alignment(
    words: list[str], start: int, stop: int, remainder: list[str]
) -> list[int]:
    """Return positions from ``start`` that align with ``remainder``, cut off to maximize matched minus skipped words."""
    pairs = align(words[start : min(stop, start + 2 * len(remainder))], remainder)
    scores = [
        0,
        *(
            num_matched
            - (text_pos + 1 - num_matched)
            - (template_pos + 1 - num_matched)
            for num_matched, (text_pos, template_pos) in enumerate(pairs, 1)
        ),
    ]
    best_score, num_matched = max(zip(scores, range(len(scores))))
    return (
        [start + text_pos for text_pos, _ in pairs[:num_matched]]
        if best_score > _SPURIOUS_MATCH_WORDS
        else []
    )


def _find_matches(
    text: str, patterns: list[_Pattern], min_coverage: float
) -> list[dict]:
    """Return license matches in text order, resolving overlaps by the highest count of matched minus missing words."""
    lowercased = _lower(text)
    words = _WORD_RE.findall(lowercased)
    word_positions = index_word_positions(words, range(len(words)))
    candidates = [
        (
            len(pattern.words) - 2 * len(run),
            run[-1] - run[0],
            run[0],
            pattern_idx,
            len(run),
        )
        for pattern_idx, pattern in enumerate(patterns)
        if pattern.required <= word_positions.keys()
        for run in _find_alignments(
            words, word_positions, pattern, round(min_coverage * len(pattern.words), 9)
        )
    ]
    word_spans = (
        [word.span() for word in _WORD_RE.finditer(lowercased)] if candidates else []
    )
    covered_positions = set()
    selected = []
    matches = []
    for _, extent, first, pattern_idx, num_aligned in sorted(candidates):
        if covered_positions.isdisjoint(
            candidate_range := range(first, first + extent + 1)
        ):
            covered_positions.update(candidate_range)
            selected.append((first, first + extent, pattern_idx, num_aligned))
    for (first, last, pattern_idx, num_aligned), (next_start, *_) in pairwise(
        [*sorted(selected), (len(words),)]
    ):
        pattern = patterns[pattern_idx]
        extension = _extend_alignment(words, last + 1, next_start, pattern.rest)
        coverage = (num_aligned + len(extension)) / (
            len(pattern.words) + len(pattern.rest)
        )
        span = {
            "start": word_spans[first][0],
            "end": word_spans[max(extension, default=last)][1],
        }
        matches.append({"license_id": pattern.license_id, "coverage": coverage} | span)
    return matches


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Search each ``text`` for the license ``templates``, returning ``doc_id`` and an array of ``matches`` per row.

    Each match has a ``license_id``, a ``coverage`` (the fraction of template words aligned), and ``start`` and ``end``
    as zero-based code point offsets. Matching ignores case, punctuation and line breaks. Ties on the same passage go
    to the earlier template. A keyword prefilter skips texts that contain no template's longest required word before
    they reach the Python worker. No shuffle is needed.

    For templates with an opening, ``min_coverage`` applies to the opening, while the reported coverage and span refer
    to the full wording. A license with its disclaimer removed is therefore still detected, with lower coverage.

    Null or empty texts have no matches. Rows with a null or duplicate ``doc_id`` are scanned normally, and empty
    input returns no rows.
    """
    patterns = [_Pattern.of(template) for template in templates]
    keywords = sorted({max(sorted(pattern.required), key=len) for pattern in patterns})
    has_keyword = reduce(
        or_, (col("lowered").contains(word) for word in keywords), lit(False)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                _find_matches(text, patterns, min_coverage) if text else []
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch([batch["doc_id"], matches], _SCAN_SCHEMA)

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text()).withColumn(
        "lowered", lower("text")
    )
    prefiltered_df = texts_df.select(
        "doc_id", when(has_keyword, col("text")).alias("text")
    )
    return prefiltered_df.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
