"""Test alignment against a dynamic-programming LCS, and license detection on injected notices.

All copyright holders and edits are fictional.
"""

import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from ratebook.llm.licenses import scan_licenses
from ratebook.llm.patience import align
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, prose

LICENSE_TEXTS = {
    template.license_id: template.wording for template in reversed(COMMON_LICENSES)
}


def _lcs_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        previous = lengths.copy()
        for index, right_word in enumerate(right):
            lengths[index + 1] = (
                previous[index] + 1
                if left_word == right_word
                else max(lengths[index], previous[index + 1])
            )
    return lengths[-1]


def _scan_licenses(spark, texts: list[str], **kwargs) -> list[list]:
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), **kwargs)
    return [row.matches for row in sorted(scanned_df.collect())]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 25), unique=True), st.lists(st.integers(0, 25), unique=True)
)
def test_alignment_of_unique_words_has_lcs_length(text, template):
    assert len(align(text, template)) == _lcs_length(text, template)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_alignment_is_common_subsequence_and_self_alignment_is_complete(text, template):
    pairs = align(text, template)

    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    pairs = align("the x cat the y dog the".split(), "the cat the dog the".split())

    assert pairs == [(0, 0), (2, 1), (3, 2), (5, 3), (6, 4)]


def test_detects_every_template_with_correct_id_and_offsets(spark):
    padding = "İ " + prose(random.Random(14), 300)
    texts = [
        f"{padding}\n{template.wording.upper().replace(' ', ' \n * ')}\n{padding}"
        for template in COMMON_LICENSES
    ]

    for template, text, [match] in zip(
        COMMON_LICENSES, texts, _scan_licenses(spark, texts), strict=True
    ):
        assert (match.license_id, match.coverage, match.start) == (
            template.license_id,
            1,
            len(padding) + 1,
        )
        assert text[match.end :].lstrip("./") == f"\n{padding}"


def test_matches_edited_notices_and_rejects_near_misses(spark):
    filler = prose(random.Random(15), 40)
    cases = {
        LICENSE_TEXTS["BSD-3-Clause"].replace(
            "the copyright holder", "Example Widgets of Nowhere, Inc."
        ): ["BSD-3-Clause"],
        LICENSE_TEXTS["MIT"]
        .replace("free of charge, ", "")
        .replace("person", "one"): ["MIT"],
        "This is licensed under the MIT license": ["MIT"],
        f"Copyright A. Person. All rights reserved. {LICENSE_TEXTS['BSD-2-Clause']}": [
            "LicenseRef-All-Rights-Reserved",
            "BSD-2-Clause",
        ],
        f"{LICENSE_TEXTS['GPL-2.0']} {LICENSE_TEXTS['LGPL-3.0']} {LICENSE_TEXTS['GPL-2.0']}": [
            "GPL-2.0",
            "LGPL-3.0",
            "GPL-2.0",
        ],
        "Released under the BSD License.": [],
        "Licensed under the Apache License, Version 1.1.": [],
        LICENSE_TEXTS["MIT"][:330]: [],
        " ".join(reversed(LICENSE_TEXTS["MIT"].split())): [],
        f" {filler} ".join(LICENSE_TEXTS["ISC"].split()): [],
    }

    matches_per_doc = _scan_licenses(spark, list(cases))

    assert [
        [match.license_id for match in matches] for matches in matches_per_doc
    ] == list(cases.values())
    assert matches_per_doc[2][0].coverage == 4 / 5


@pytest.mark.parametrize(
    ("license_id", "opening_end", "end"),
    [
        ("MIT", "portions of the Software", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", "in all copies", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "with the distribution", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "prior written permission", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "into the public domain", "unlicense.org"),
    ],
)
def test_span_and_coverage_are_based_on_full_license_text(
    spark, license_id, opening_end, end
):
    full_text = " ".join(LICENSE_TEXTS[license_id].split())
    opening = full_text[: full_text.index(opening_end)] + opening_end
    warranty_clause = "The software is sold with a full warranty, and the authors are liable for any damages in any event."
    texts = [
        f"{full_text} {warranty_clause}",
        full_text.replace("IN NO EVENT", "ALWAYS"),
        opening,
        f"{opening}. {warranty_clause}",
    ]

    [complete], [edited], [truncated], [rewritten], repeated = _scan_licenses(
        spark, [*texts, f"{full_text} {full_text}"]
    )

    assert full_text[: complete.end].endswith(end)
    assert {match.license_id for match in (complete, edited, truncated, rewritten)} == {
        license_id
    }
    assert (
        1
        == complete.coverage
        > edited.coverage
        > 0.6
        > truncated.coverage
        == rewritten.coverage
    )
    assert (edited.end, truncated.end, rewritten.end) == (
        texts[1].rindex(end) + len(end),
        len(opening),
        len(opening),
    )
    assert [match.end for match in repeated] == [
        complete.end,
        len(full_text) + 1 + complete.end,
    ]


def test_detects_notice_at_end_of_long_text_and_all_repeated_notices(spark):
    notice = "Released under the MIT License.\n"

    trailing_matches, repeated_matches = _scan_licenses(
        spark, [f"{prose(random.Random(16), 60_000)} {notice}", notice * 2_000]
    )

    assert len(trailing_matches) == 1
    assert [(match.start, match.coverage) for match in repeated_matches] == [
        (n * len(notice), 1) for n in range(2_000)
    ]


def test_applies_custom_templates_and_threshold_and_breaks_ties_by_template_order(
    spark,
):
    templates = [
        LicenseTemplate(name, "Feel free to share this text", "share")
        for name in ("first", "second")
    ]

    [[match]] = _scan_licenses(
        spark, ["Share this text!"], templates=templates, min_coverage=0.5
    )

    assert tuple(match) == ("first", 0.5, 0, 15)
    with pytest.raises(ValueError, match="its own words"):
        _scan_licenses(
            spark, [], templates=[LicenseTemplate("broken", "some words", "others")]
        )


def test_edge_case_rows_have_no_matches(spark):
    assert_same_rows(
        scan_licenses(documents(spark, edge_case_rows())),
        [(doc_id, []) for doc_id, _ in edge_case_rows()],
    )
