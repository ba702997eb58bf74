"""Tests that the cell parsers match a Python reference implementation, with ANSI mode on and off."""

import itertools
import re

import pytest
from pyspark.sql.functions import count_distinct

from ratebook.functions.cells import (
    are_valid_counts,
    parse_count,
    count_sql,
    add_digits_only_flag,
    parse_number,
    number_sql,
    serialize_columns,
)
from tests.awkward_tables import EDGE_CASE_CELLS
from tests.compare import assert_same_rows

CELL_COLUMNS = ["a", "b"]
# Synthetic values, including pairs that would collide under naive concatenation.
CELL_PAIRS = list(
    itertools.product(
        {*EDGE_CASE_CELLS, "1", "12", "2", "-", ",", "1,", "9" * 400}, repeat=2
    )
)


def _parse_count(text: str | None) -> int | None:
    digits = (text or "").strip(" ")
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and len(digits) <= 10
        else None
    )


def _parse_number(text: str | None) -> float | None:
    try:
        return float(text) if re.fullmatch("[-+ .0-9eE]+", text or "") else None
    except ValueError:
        return None


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def rows(spark, settings, request):
    settings({"spark.sql.ansi.enabled": request.param})
    return spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(CELL_PAIRS)],
        "place int, a string, b string",
    )


def test_digits_only_fast_path_matches_full_parsing(rows):
    expected = [
        (i, _parse_count(text), _parse_number(text))
        for i, (text, _) in enumerate(CELL_PAIRS)
    ]

    assert_same_rows(
        rows.select("place", parse_count("a"), parse_number("a")), expected
    )
    assert_same_rows(
        add_digits_only_flag(rows, CELL_COLUMNS).selectExpr(
            "place", count_sql("a"), number_sql("a")
        ),
        expected,
    )


def test_are_valid_counts_checks_every_column(rows):
    expected_flags = [
        all(text is None or _parse_count(text) is not None for text in pair)
        for pair in CELL_PAIRS
    ]

    assert_same_rows(
        rows.select("place", are_valid_counts(CELL_COLUMNS)),
        list(enumerate(expected_flags)),
    )


def test_serialize_columns_has_no_collisions(rows):
    assert rows.select(count_distinct(serialize_columns(CELL_COLUMNS))).first()[
        0
    ] == len(CELL_PAIRS)
