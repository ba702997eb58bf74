"""Row-by-row reference implementations of the archive and page jobs, using the standard library."""

import csv
import hashlib
import io
import itertools
import re
import tempfile
import zipfile
from collections import defaultdict
from html.parser import HTMLParser
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit

import numpy as np

from ratebook import layout
from ratebook.functions.ages import WAREHOUSE_CATEGORIES
from tests.tables import read_rows, write_tables

YEARS = [str(year) for year in range(2010, 2016)]
HEADERS = defaultdict(
    lambda: layout.DEATHS_HEADER,
    pop=layout.POPULATION_HEADER,
    country_codes=layout.COUNTRIES_HEADER,
)


class ArchiveEntry(NamedTuple):
    source: dict
    number: int
    name: str
    file_name: str
    data: bytes

    @property
    def facts(self) -> tuple[int, str]:
        return len(self.data), hashlib.sha256(self.data).hexdigest()

    def table(self) -> tuple[list[str], list[list[str]]]:
        records = [
            fields
            for fields in csv.reader(
                io.StringIO(self.data.decode("utf-8-sig"), newline="")
            )
            if fields
        ]
        return (records[0] if records else []), records[1:]

    def names(self) -> list[str]:
        return [name.lower() for name in self.table()[0]]

    def rows(self) -> list[dict]:
        columns = self.names()
        return [
            {name: field or None for name, field in zip(columns, fields)}
            for fields in self.table()[1]
        ]


def _release_key(row: dict) -> tuple:
    return row["site_id"], row["run_date"]


def _read_archives(data_dir: str) -> list[tuple[dict, list[ArchiveEntry] | None]]:
    """Return a (row, entries) pair for each archive. Entries is None if the archive is corrupt."""
    archives = []
    for row in read_rows(data_dir, "raw_archives"):
        if not re.fullmatch(r"raw/.*\.zip", row["path"]):
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            archive_entries = []
            for entry_number, info in enumerate(archive.infolist(), 1):
                name, data = info.filename.split("/")[-1], archive.read(info)
                if name and "__MACOSX" not in info.filename:
                    file_name = re.sub(r"\.file(?=.*\.file$|$)", ".csv", name)
                    archive_entries.append(
                        ArchiveEntry(row, entry_number, info.filename, file_name, data)
                    )
        except zipfile.BadZipFile:
            archive_entries = None
        archives.append((row, archive_entries))
    return archives


def entries(data_dir: str) -> list[ArchiveEntry]:
    return [
        entry
        for _, archive_entries in _read_archives(data_dir)
        for entry in archive_entries or []
    ]


def _group_candidate_entries(
    data_dir: str,
) -> dict[tuple, dict[str, list[ArchiveEntry]]]:
    releases = {
        _release_key(row): defaultdict(list)
        for row in read_rows(data_dir, "raw_archives")
    }
    for entry in sorted(
        entries(data_dir),
        key=lambda entry: (entry.source["path"].encode(), entry.number),
    ):
        if not entry.file_name.lower().endswith((".xlsx", ".pdf")):
            releases[_release_key(entry.source)][entry.file_name].append(entry)
    return dict(sorted(releases.items()))


def get_routed_entries(data_dir: str) -> dict[tuple, dict[str, ArchiveEntry]]:
    return {
        key: {name: candidates[-1] for name, candidates in files.items()}
        for key, files in _group_candidate_entries(data_dir).items()
    }


def extract_archives(data_dir: str):
    for entry in entries(data_dir):
        is_text = entry.data.decode(errors="ignore").encode() == entry.data
        conversion = (
            ("text" if is_text else "binary")
            if entry.name.endswith(".file")
            else "copy"
        )
        entry_key = entry.source["object_id"], entry.number, *_release_key(entry.source)
        yield *entry_key, entry.name, entry.file_name, conversion, *entry.facts


def route_extracted_files(data_dir: str):
    for release, files in _group_candidate_entries(data_dir).items():
        for name, (*overwritten, selected) in files.items():
            yield *release, name, f"file_for_process/{name}", selected.source[
                "path"
            ], *selected.facts, len(overwritten)


def export_release_files(data_dir: str):
    sorted_entries = sorted(
        entries(data_dir),
        key=lambda entry: (entry.source["path"].encode(), entry.number),
    )
    for (release, name), entry in {
        (_release_key(entry.source), entry.file_name): entry for entry in sorted_entries
    }.items():
        for prefix in ["extracted"] + ["file_for_process"] * (
            not name.lower().endswith((".xlsx", ".pdf"))
        ):
            yield *release, f"{prefix}/{name}", entry.source["object_id"], *entry.facts


def stream_archive_ingest(data_dir: str):
    releases = defaultdict(list)
    for row, archive_entries in _read_archives(data_dir):
        releases[_release_key(row)].append(
            (round(row["stored_at"].timestamp() * 1e6), archive_entries)
        )
    for release, archives in releases.items():
        timestamps, entry_lists = zip(*archives)
        sizes = [
            len(entry.data)
            for archive_entries in entry_lists
            for entry in archive_entries or []
        ]
        yield *release, len(archives), entry_lists.count(None), len(sizes), sum(
            sizes
        ), max(timestamps)


def csv_header_check(data_dir: str):
    for entry in entries(data_dir):
        if entry.file_name in layout.DATA_FILES:
            expected, actual = {
                name.lower(): name for name in HEADERS[entry.file_name]
            }, entry.names()
            missing = ",".join(
                name
                for lower_name, name in expected.items()
                if lower_name not in actual
            )
            extra = ",".join(
                name for name in entry.table()[0] if name.lower() not in expected
            )
            positions = [actual.index(name) for name in expected if name in actual]
            yield entry.source[
                "object_id"
            ], entry.number, entry.file_name, missing, extra, positions != sorted(
                positions
            )


def load_death_files(data_dir: str):
    for entry in entries(data_dir):
        if revision := layout.DEATHS_FILES.get(entry.file_name):
            header, records = entry.table()
            for row_number, (row, fields) in enumerate(zip(entry.rows(), records), 1):
                values = map(row.get, layout.DEATHS_COLUMNS)
                yield entry.source[
                    "object_id"
                ], entry.number, row_number, revision, *values, len(fields) != len(
                    header
                )


def stack_files_by_position(data_dir: str):
    for release, files in get_routed_entries(data_dir).items():
        parts = [files[name] for name in layout.ICD10_FILES if name in files]
        headers = [
            [name for name in part.names() if name not in layout.UNUSED_COLUMNS]
            for part in parts
        ]
        if len(set(map(len, headers))) > 1:
            continue
        for part, header in zip(parts, headers):
            column_mask = [name in header for name in part.names()]
            for row_number, fields in enumerate(part.table()[1], 1):
                row = dict(zip(headers[0], itertools.compress(fields, column_mask)))
                values = (
                    row.get(name) or None for name in layout.REQUIRED_DEATHS_COLUMNS
                )
                yield *release, int(
                    part.file_name[-1]
                ), row_number, *values, header != headers[0]


def release_row_changes(data_dir: str):
    def group_by_key(files: dict[str, ArchiveEntry]) -> dict[tuple, list]:
        values = defaultdict(list)
        for row in (
            row
            for name in layout.ICD10_FILES
            if name in files
            for row in files[name].rows()
        ):
            values[tuple(map(row.get, layout.RECORD_KEY))].append(
                tuple(map(row.get, layout.COUNT_COLUMNS))
            )
        return values

    for (old_release, old_files), (new_release, new_files) in itertools.pairwise(
        get_routed_entries(data_dir).items()
    ):
        old = group_by_key(old_files)
        new = group_by_key(new_files)
        for key in {*old, *new} if old_release[0] == new_release[0] else ():
            if set(old[key]) != set(new[key]):
                change_type = (
                    "changed"
                    if old[key] and new[key]
                    else "removed" if old[key] else "added"
                )
                yield *new_release, old_release[1], *key, change_type, len(
                    old[key]
                ), len(new[key])


def _build_cleaned_rows(files: dict[str, ArchiveEntry]):
    population = files["pop"].rows()
    countries = files["country_codes"].rows()
    for name, revision in layout.DEATHS_FILES.items():
        for row in files[name].rows() if name in files else []:
            join_key = country, year, sex = tuple(
                map(row.get, layout.POPULATION_JOIN_KEY)
            )
            if country != "5020" or year not in YEARS or sex is None:
                continue
            pop_rows = [
                pop_row
                for pop_row in population
                if tuple(map(pop_row.get, layout.POPULATION_JOIN_KEY)) == join_key
            ]
            country_names = [
                country_row.get("name")
                for country_row in countries
                if country_row.get("country") == country
            ]
            for pop_row, country_name, band in itertools.product(
                pop_rows, country_names, layout.BANDS
            ):
                counts = row.get(f"deaths{band}"), pop_row.get(f"pop{band}")
                yield *join_key, str(band), row.get("list"), row.get(
                    "cause"
                ), revision, *counts, country_name


def release_gate_report(data_dir: str):
    corrupt_releases = {
        _release_key(row)
        for row, archive_entries in _read_archives(data_dir)
        if archive_entries is None
    }
    for release, files in get_routed_entries(data_dir).items():
        part_count = sum(name in files for name in layout.ICD10_FILES)
        missing_columns = {
            column
            for name in files.keys() & layout.DATA_FILES
            for column in set(map(str.lower, HEADERS[name])).difference(
                files[name].names()
            )
        }
        if release in corrupt_releases:
            status = "bad_archive"
        elif not part_count:
            status = "no_icd10_file"
        elif not files.keys() >= {*layout.OLDER_DEATHS_FILES, "pop", "country_codes"}:
            status = "missing_file"
        elif missing_columns - {*layout.UNUSED_COLUMNS, "lb"}:
            status = "missing_column"
        else:
            status = "ok" if any(_build_cleaned_rows(files)) else "empty_selection"
        yield *release, part_count, status


def _get_valid_releases(data_dir: str) -> list[tuple]:
    return [row[:2] for row in release_gate_report(data_dir) if row[-1] == "ok"]


def prepare_from_archives(data_dir: str):
    files = get_routed_entries(data_dir)
    return [
        (*release, *row)
        for release in _get_valid_releases(data_dir)
        for row in _build_cleaned_rows(files[release])
    ]


def monthly_refresh(data_dir: str):
    return _compute_percentages(data_dir, dict(_get_valid_releases(data_dir)).items())


def _compute_percentages(data_dir: str, releases):
    def parse_numbers(values) -> list[float]:
        return [
            float(value)
            for value in values
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value or "")
        ]

    category_by_band = {
        str(band): name
        for name, bands in WAREHOUSE_CATEGORIES.items()
        for band in bands
    }
    files = get_routed_entries(data_dir)
    groups = defaultdict(list)
    for release in releases:
        for _, year, sex, band, _, cause, _, *counts, name in _build_cleaned_rows(
            files[release]
        ):
            if name == "Australia" and cause not in (None, "AAA"):
                groups[
                    *release,
                    int(year),
                    sex,
                    category_by_band[band],
                    re.sub("^(...)(.)$", r"\1.\2", cause),
                ].append(counts)
    for key, count_pairs in groups.items():
        deaths, population = map(parse_numbers, zip(*count_pairs))
        yield *key, (
            float(np.float32(sum(deaths) / sum(population) * 100))
            if deaths and sum(population)
            else None
        )


class _AnchorParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.hrefs = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs.append(dict(attrs).get("href") or "")


def discover_archive_links(data_dir: str):
    for page in read_rows(data_dir, "download_pages"):
        hrefs = [
            href for href in _AnchorParser(page["html"] or "").hrefs if ".zip" in href
        ]
        urls = [urlsplit(urljoin(page["url"], href)) for href in hrefs]
        # RFC 3986 also removes dot segments from URLs that are already absolute; urljoin does not.
        urls = [url._replace(path=url.path and urljoin("/", url.path)) for url in urls]
        file_names = [url.path.split("/")[-1] if url.scheme else None for url in urls]
        for link_number, (href, url, file_name) in enumerate(
            zip(hrefs, urls, file_names), 1
        ):
            target = (
                url.geturl(),
                file_name,
                f"raw/{file_name}",
                file_name not in file_names[link_number:],
            )
            yield page["page_id"], link_number, href, *(
                target if url.scheme else [None] * 4
            )


def download_reconciliation(data_dir: str):
    release_by_page = {
        page["page_id"]: _release_key(page)
        for page in read_rows(data_dir, "download_pages")
    }
    sizes = {
        (*_release_key(row), row["path"]): len(row["content"])
        for row in read_rows(data_dir, "raw_archives")
    }
    links = defaultdict(list)
    for page_id, _, _, url, _, path, _ in discover_archive_links(data_dir):
        links[*release_by_page[page_id], path].append(url)
    for key in {*links, *sizes}:
        if (key[2] or "").startswith("raw/"):
            status = (
                "missing"
                if key not in sizes
                else "stored" if links[key] else "unlinked"
            )
            yield *key, len(links[key]), len(set(links[key])), sizes.get(key), status


def _simulate_downloads(data_dir: str) -> dict[tuple, tuple[int, str | None, dict]]:
    """Map each release to its attempt count, the last attempt's first error in sort order, and {path: (URL, content)}."""
    release_by_page = {
        page["page_id"]: _release_key(page)
        for page in read_rows(data_dir, "download_pages")
    }
    responses = sorted(
        read_rows(data_dir, "download_responses"),
        key=lambda row: (row["attempt"], row["response_id"]),
    )
    links = sorted(link for link in discover_archive_links(data_dir) if link[3])
    downloads = {}
    for release in sorted(set(release_by_page.values())):
        run_responses = [row for row in responses if row["run_date"] == release[1]]
        for attempt in (1, 2):
            response_by_url = {
                row["url"]: row for row in run_responses if row["attempt"] <= attempt
            }
            errors, stored = [], {}
            for _, _, _, link, _, path, _ in (
                link for link in links if release_by_page[link[0]] == release
            ):
                url = link.partition("#")[0]
                if url not in response_by_url:
                    errors.append(f"{url}: No answer")
                elif (status := response_by_url[url]["status"]) is None:
                    errors.append(f"{url}: The connection failed")
                elif 400 <= status <= 599:
                    errors.append(f"{url}: HTTP status {status}")
                else:
                    stored[path] = link, response_by_url[url]["content"] or b""
            downloads[release] = (
                attempt,
                min(errors, default=None),
                {} if errors else stored,
            )
            if not errors:
                break
    return downloads


def download_archives(data_dir: str):
    for release, (attempts, error, stored) in _simulate_downloads(data_dir).items():
        objects = [
            (path, url, len(data), hashlib.sha256(data).hexdigest())
            for path, (url, data) in stored.items()
        ]
        yield from (
            (*release, error, attempts, *metadata)
            for metadata in objects or [[None] * 4]
        )


def pages_to_warehouse(data_dir: str):
    downloads = _simulate_downloads(data_dir)
    objects = [
        {"site_id": site_id, "run_date": run_date, "path": path, "content": content}
        for (site_id, run_date), (_, _, stored) in downloads.items()
        for path, (_, content) in stored.items()
    ]
    with tempfile.TemporaryDirectory() as temp_dir:
        raw_dir = write_tables(Path(temp_dir), raw_archives=objects)
        statuses = {row[:2]: row[-1] for row in release_gate_report(raw_dir)}
        percentages = list(_compute_percentages(raw_dir, _get_valid_releases(raw_dir)))
    serving_dates = {}
    for (site_id, run_date), (attempts, error, stored) in downloads.items():
        outcome = (
            "download_failed"
            if error
            else statuses.get((site_id, run_date), "no_icd10_file")
        )
        if outcome == "ok":
            serving_dates[site_id] = run_date
        values = [
            row[-1]
            for row in percentages
            if row[:2] == (site_id, serving_dates.get(site_id))
        ]
        non_null_values = [value for value in values if value is not None]
        total_bytes = sum(len(content) for _, content in stored.values())
        serving_stats = (
            serving_dates.get(site_id),
            len(values),
            sum(non_null_values) if non_null_values else None,
        )
        yield site_id, run_date, attempts, len(
            stored
        ), total_bytes, outcome, *serving_stats
