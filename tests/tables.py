"""Helpers for building small input tables. All rows, files and URLs are synthetic."""

import csv
import datetime
import io
import warnings
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratebook import layout
from ratebook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
START_TIME = datetime.datetime(2023, 12, 31, 20, tzinfo=datetime.UTC)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _ARROW_TYPES[data_type] for column, data_type in fields}),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def deaths_row(fill="1", **values) -> dict:
    key = {
        "country": "5020",
        "year": "2010",
        "list": "104",
        "cause": "A000",
        "sex": "1",
    }
    return {
        **dict.fromkeys(layout.DEATHS_COLUMNS),
        **key,
        **dict.fromkeys(layout.COUNT_COLUMNS, fill),
        **values,
    }


def population_row(fill="100", **values) -> dict:
    key = {"country": "5020", "year": "2010", "sex": "1", "lb": fill}
    return {
        **dict.fromkeys(layout.POPULATION_COLUMNS),
        **key,
        **dict.fromkeys(layout.POPULATION_BAND_COLUMNS, fill),
        **values,
    }


def update_row(
    update_id: int,
    minute: float,
    change_type="upsert",
    delay_hours: float = 0,
    **values,
) -> dict:
    revised_at = START_TIME + datetime.timedelta(minutes=minute)
    timestamps = {
        "revised_at": revised_at,
        "received_at": revised_at + datetime.timedelta(hours=delay_hours),
    }
    return {
        "update_id": update_id,
        **timestamps,
        "change_type": change_type,
        **deaths_row(**values),
    }


def csv_file(header, rows: list[dict], line_terminator: str = "\n") -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows(
        [header, *([row.get(name.lower()) for name in header] for row in rows)]
    )
    return buffer.getvalue().encode()


def zip_file(entries, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from ``entries``: a mapping, or (name, data) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in entries.items() if isinstance(entries, dict) else entries:
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def release_files(
    deaths: list[dict] | None = None, **overrides: bytes | None
) -> dict[str, bytes]:
    """Return the files of a valid release. ``overrides`` adds or replaces files, or drops those set to None."""
    files = {
        "Morticd10_part1": csv_file(
            layout.DEATHS_HEADER, [deaths_row()] if deaths is None else deaths
        ),
        **dict.fromkeys(
            layout.OLDER_DEATHS_FILES,
            csv_file(layout.DEATHS_HEADER, [deaths_row(year="1970")]),
        ),
        "pop": csv_file(layout.POPULATION_HEADER, [population_row()]),
        "country_codes": b"country,name\n5020,Australia\n",
        **overrides,
    }
    return {name: data for name, data in files.items() if data is not None}


def raw_archive_rows(*objects: tuple[int, int, str, bytes]) -> list[dict]:
    """Build ``raw_archives`` rows from (site_id, month, path, content) tuples."""
    return [
        {
            "object_id": object_id,
            "site_id": site_id,
            "run_date": datetime.date(2024, month, 1),
            "path": path,
            "stored_at": START_TIME
            + datetime.timedelta(days=31 * month, hours=-object_id),
            "content": content,
        }
        for object_id, (site_id, month, path, content) in enumerate(objects, 1)
    ]
