"""Split and parse CSV files stored in a table as blocks of bytes.

Spark's CSV source requires standalone files that share a header. Files inside archives meet neither
requirement, so they are split into blocks on record boundaries during extraction. Each block stores its
file's header and the number of preceding records, so any executor can parse any block independently.
"""

import codecs
import re
from collections.abc import Iterator, Sequence
from typing import IO, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, size, split, transform

from ratebook.functions.wide import literal_sql

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
# Matches a non-empty record without its LF or CRLF. Only a quote at the start of a field opens a quoted section.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_INSIDE_QUOTES}"?|"|\r(?=[^\n]))++'
_FIELD_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES}"?)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_RECORD_BYTES = re.compile(_RECORD.encode())


class Block(NamedTuple):
    """A contiguous byte range of a file. For CSV files, ``records_before`` counts the header as a record."""

    content: bytes | None
    header: str | None = None
    records_before: int | None = None


def split_into_blocks(file: IO[bytes], block_bytes: int) -> Iterator[Block]:
    """Split a CSV file on record boundaries into one or more blocks that concatenate to the original bytes."""
    buffer = file.read(len(codecs.BOM_UTF8))
    bom = codecs.BOM_UTF8 if buffer == codecs.BOM_UTF8 else b""
    buffer = buffer.removeprefix(bom)
    header, records_before = None, 0
    while True:
        read_size = max(block_bytes, len(buffer))
        chunk = file.read(read_size)
        buffer += chunk
        is_last = len(chunk) < read_size
        # The last matched record may be incomplete, so defer it to the next block.
        record_offsets = (
            []
            if is_last
            else [match.start() for match in _RECORD_BYTES.finditer(buffer)]
        )
        if not is_last and len(record_offsets) < 2:
            continue
        if header is None and (header_match := _RECORD_BYTES.search(buffer)):
            header = header_match[0].decode(errors="replace")
        end = len(buffer) if is_last else record_offsets[-1]
        yield Block(bom + buffer[:end], header, records_before)
        if is_last:
            return
        bom, buffer, records_before = (
            b"",
            buffer[end:],
            records_before + len(record_offsets) - 1,
        )


def _split_fields_sql(record_sql: str) -> str:
    """Build SQL that splits a record into fields. Most records have no quotes and use a plain ``SPLIT``."""
    unquoted_sql = (
        f"""REPLACE(REGEXP_EXTRACT(field, r'{_QUOTED_FIELD}', 1), '""', '"')"""
        f" || REGEXP_EXTRACT(field, r'{_QUOTED_FIELD}', 2)"
    )
    raw_fields_sql = (
        f"REGEXP_EXTRACT_ALL(',' || {record_sql}, r'{_FIELD_AFTER_COMMA}', 1)"
    )
    quoted_split_sql = f"""TRANSFORM({raw_fields_sql}, field -> IF(STARTSWITH(field, '"'), {unquoted_sql}, field))"""
    return f"""IF(CONTAINS({record_sql}, '"'), {quoted_split_sql}, SPLIT({record_sql}, ','))"""


def may_contain_sql(text_sql: str, value: str) -> str:
    """Build a SQL prefilter that is false only if no CSV field equals ``value``. Much cheaper than parsing."""
    # Quotes can appear in the middle of a value, so remove them from both sides before comparing.
    unquoted_literal = literal_sql(value.replace('"', ""))
    return f"""CONTAINS(REPLACE({text_sql}, '"'), {unquoted_literal})"""


def header_names(lower_case: bool = True) -> Column:
    """Return the column names in a block's ``header`` in file order, or an empty array for an empty file."""
    return expr(
        f"COALESCE({_split_fields_sql('LOWER(header)' if lower_case else 'header')}, ARRAY())"
    )


def column_positions(columns: Sequence[str], names: Column) -> Column:
    """Return the 0-based index of each column's first occurrence in the ``names`` array, or -1 if missing."""
    requested_names = split(lit(",".join(columns)), ",")
    return transform(
        requested_names, lambda column: (array_position(names, column) - 1).cast("int")
    )


def parse_records_by_position(
    blocks_df: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    wanted_value: str | None = None,
) -> DataFrame:
    """Parse blocks into one row per data record, reading ``columns`` from the field indices in ``positions``.

    Empty lines and extra fields are ignored, empty and missing fields become null, and values are not trimmed.
    ``record_no`` starts at 1 in each file, and ``field_count`` is the number of fields in the record.
    Callers that filter on one value can pass it as ``wanted_value`` to skip records that cannot contain it.
    """
    text_sql = r"STRING(IF(block_no = 0 AND SUBSTR(content, 1, 3) = X'EFBBBF', SUBSTR(content, 4), content))"
    fields_sql = _split_fields_sql("record")
    if wanted_value is not None:
        fields_sql = (
            f"IF({may_contain_sql('record', wanted_value)}, {fields_sql}, NULL)"
        )
    records_sql = f"TRANSFORM(REGEXP_EXTRACT_ALL({text_sql}, r'{_RECORD}', 0), record -> {fields_sql})"
    return (
        blocks_df.selectExpr(
            *keep_cols,
            "positions",
            "records_before",
            f"POSEXPLODE({records_sql}) AS (place, fields)",
        )
        .filter("records_before + place > 0 AND fields IS NOT NULL")
        .selectExpr(
            *keep_cols,
            "records_before + place AS record_no",
            "SIZE(fields) AS field_count",
            "TRANSFORM(positions, position -> IF(GET(fields, position) = '', NULL, GET(fields, position))) AS cells",
        )
        .selectExpr(
            *keep_cols,
            "record_no",
            "field_count",
            *(f"cells[{i}] AS {name}" for i, name in enumerate(columns)),
        )
    )


def parse_records_by_name(
    blocks_df: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    wanted_value: str | None = None,
) -> DataFrame:
    """Like :func:`parse_records_by_position`, but look up the lower-case ``columns`` in each file's header.

    ``ragged`` flags records whose field count differs from the header's.
    """
    with_positions_df = blocks_df.withColumn("names", header_names()).withColumns(
        {"positions": column_positions(columns, col("names")), "width": size("names")}
    )
    records_df = parse_records_by_position(
        with_positions_df, [*keep_cols, "width"], columns, wanted_value
    )
    return records_df.withColumn("ragged", expr("field_count <> width")).drop(
        "field_count", "width"
    )
