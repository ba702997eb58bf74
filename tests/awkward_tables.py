"""Small test tables covering edge cases. All data, including the malformed text, is synthetic."""

import codecs
import datetime
import itertools
import random
import zipfile
from pathlib import Path

from ratebook.layout import (
    COUNT_COLUMNS,
    DEATHS_HEADER,
    POPULATION_BAND_COLUMNS,
    POPULATION_HEADER,
    RECORD_KEY,
)
from tests.tables import (
    csv_file,
    deaths_row,
    population_row,
    raw_archive_rows,
    release_files,
    update_row,
    write_tables,
    zip_file,
)

EDGE_CASE_CELLS = [
    *(
        None,
        None,
        "",
        " ",
        " 7 ",
        "007",
        "0",
        "00",
        "9999999999",
        "12345678901",
        "00000000001",
    ),
    *(
        "+5",
        "-1",
        "-0",
        "12.0",
        "12.5",
        ".5",
        "5.",
        "1e2",
        "1E-1",
        "1e",
        ".",
        "1,016",
        "1 2",
    ),
    *(
        "x",
        "<5",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x10",
        "1_0",
        "7\n",
        "\t7",
        " 7",
        "٣",
        "9 (" + "note " * 300 + ")",
    ),
]
EDGE_CASE_KEYS = {
    "country": [None, "", "05020", "5020 "],
    "admin1": ["", "é"],
    "subdiv": ["", "A30"],
    "year": [None, "", "2010.0", " 2010", "2010\n", "n.d.", "0999", "2.0119e3", "1e12"],
    "list": [None, "103", "10m"],
    "cause": [
        None,
        "",
        "a000",
        "A00.0",
        " A 00",
        "aaa",
        "A.AA",
        "Ä000",
        "r99",
        "ß00",
        "😀000",
        "Z999",
        "1001",
    ],
    "sex": [None, "9", "M", "1 "],
}
CAUSES = [
    "AAA",
    "A000",
    "A001",
    "A00",
    "B01",
    "C50",
    "C61",
    "D10",
    "E11",
    "I21",
    "J18",
    "K70",
    "R99",
    "R54",
]


def _inject_edge_cases(
    rows: list[dict], columns: list[str], rng: random.Random
) -> list[dict]:
    dirty_rows = []
    for row in rows:
        if rng.random() < 0.25:
            row = {
                **row,
                rng.choice([columns[0], *rng.sample(columns, 4)]): rng.choice(
                    EDGE_CASE_CELLS
                ),
            }
        if rng.random() < 0.02:
            row = {**row, **dict.fromkeys(columns, rng.choice([None, "0"]))}
        dirty_rows += [row] * rng.choice([0, *[1] * 12, 2, 3])
        if rng.random() < 0.1:
            dirty_rows.append(
                {
                    **row,
                    rng.choice([columns[0], "frmat", *columns]): str(
                        rng.randrange(900)
                    ),
                }
            )
        if rng.random() < 0.3:
            key = rng.choice([name for name in EDGE_CASE_KEYS if name in row])
            dirty_rows += [{**row, key: rng.choice(EDGE_CASE_KEYS[key])}] * rng.choice(
                [1, 2]
            )
    rng.shuffle(dirty_rows)
    return dirty_rows


def _make_death_rows(regions, years, causes, rng: random.Random) -> list[dict]:
    rows = []
    for (country, admin1), year, sex, cause in itertools.product(
        regions, years, "12", causes
    ):
        band_counts = [
            rng.choice([0, 0, 1, 2, band]) + 3 * (cause == "AAA")
            for band in range(2, 27)
        ]
        total = rng.choice([*[sum(band_counts)] * 6, 40, 40, 0, 900])
        counts = dict(
            zip(COUNT_COLUMNS, map(str, [total, *band_counts, band_counts[0], 0, 0, 0]))
        )
        rows.append(
            deaths_row(
                country=country,
                admin1=admin1,
                year=str(year),
                sex=sex,
                cause=cause,
                **counts,
            )
        )
    return _inject_edge_cases(rows, COUNT_COLUMNS, rng)


def _make_population_rows(regions, years, rng: random.Random) -> list[dict]:
    columns = [*POPULATION_BAND_COLUMNS, "lb"]
    rows = []
    for (country, admin1), year, sex in itertools.product(regions, years, "12"):
        counts = {column: str(rng.randrange(5, 9) * 100) for column in columns}
        rows.append(
            population_row(
                country=country, admin1=admin1, year=str(year), sex=sex, **counts
            )
        )
    edge_key_rows = [
        population_row(**{key: value})
        for key in ("country", "year", "sex")
        for value in EDGE_CASE_KEYS[key]
    ]
    return [
        *_inject_edge_cases(rows, columns, rng),
        *edge_key_rows,
        population_row("0", year="2011", sex="9"),
    ]


def _make_update_rows(deaths: list[dict], rng: random.Random) -> list[dict]:
    keys = [{name: row[name] for name in RECORD_KEY} for row in deaths[:70]]
    keys += [
        {"year": "2016", "cause": "N17"},
        {"country": "9999"},
        dict.fromkeys(RECORD_KEY),
    ]
    updates = [
        update_row(
            update_id,
            minute=rng.choice(
                [15 * rng.randrange(200), 15 * rng.randrange(20) + 1 / 60e6, 0]
            ),
            change_type=rng.choice([*["upsert"] * 6, *["delete"] * 3, None, "UPSERT"]),
            delay_hours=rng.choice([0, 0, 168, 168.001, 2000]),
            fill=rng.choice(["1", "2", None]),
            deaths1=rng.choice(EDGE_CASE_CELLS[:10]),
            **rng.choice(keys),
        )
        for update_id in rng.sample(range(1000), 250)
    ]
    return updates + rng.sample(updates, 40)


def _make_cause_code_rows() -> list[dict]:
    codes = [
        *(
            (10, "CH-A", None, None),
            (10, "A00-A09", "CH-A", []),
            (10, "A00", "A00-A09", ["A00"]),
        ),
        *(
            (10, "A000", "A00", None),
            (10, "A001", "A00", None),
            (10, "B01", "unlisted", None),
        ),
        *(
            (10, "C50", "C61", None),
            (10, "C61", "D10", None),
            (10, "D10", "C50", None),
            (10, "E11", "C50", None),
        ),
        *((10, "I21", "I21", None), (10, "J18", "L0", None), (10, "R99", None, None)),
        *((10, f"L{level}", f"L{level + 1}", None) for level in range(11)),
        *(
            (9, "A000", "A00", ["A00", "B01", None, "unlisted"]),
            (9, "A001", None, ["B01", "B01", "C50"]),
        ),
        *(
            (9, "A00", None, ["R99"]),
            (8, "A000", None, ["A001"]),
            (7, "A001", None, ["A000"]),
            (7, "A000", None, []),
        ),
    ]
    only_sex = {"C50": "2", "C61": "1"}
    fields = ("icd_code", "code", "parent_code", "next_codes")
    return [
        {
            **dict(zip(fields, row)),
            "title": f"{row[:2]}",
            "only_sex": only_sex.get(row[1]),
        }
        for row in codes
    ]


def _make_archive_rows() -> list[dict]:
    edge_case_rows = [
        deaths_row(cause="B01", deaths3=cell)
        for cell in ('say "hi", twice', "two\nlines", " 7 ", "é")
    ]
    ragged_csv = (
        csv_file(DEATHS_HEADER, edge_case_rows, "\r\n")
        + b'\r\n\n5020,,,2010,104,C50,1\r\n \n""\n'
        + b"1," * 50
        + b'5"x'
    )
    population_rows = [
        population_row(),
        population_row("7", admin1="901"),
        population_row(sex=None),
    ]
    dirty_files = release_files(
        Morticd10_part2=codecs.BOM_UTF8 + b"\n" + ragged_csv,
        Morticd10_part4=csv_file(
            [name.upper() for name in reversed(DEATHS_HEADER)],
            [deaths_row(cause="D10")],
        ),
        Morticd10_part5=csv_file(
            [n for n in DEATHS_HEADER if n not in ("Admin1", "Frmat")],
            [deaths_row()] * 2,
        ),
        Morticd9=csv_file(
            [*DEATHS_HEADER, "Note", "", " Year", "note"], [deaths_row(cause="B020")]
        ),
        pop=csv_file(POPULATION_HEADER, population_rows),
    )
    documents = {
        **{
            "docs/": b"",
            "docs/Guide.PDF": b"\xff\xfe",
            "docs/sheet.xlsx": b"x",
            "docs/résumé.txt": b"",
        },
        **{
            "a.file.b.file": "é".encode(),
            "bytes.file": b"\xc3",
            "empty.file": b"",
            "__MACOSX/._pop": b"\x00",
        },
    }
    uncompressed_zip = zip_file(
        {"first": b"fine", "second": b"checksummed"}, zipfile.ZIP_STORED
    )
    patch_csv = csv_file(DEATHS_HEADER, [deaths_row("5"), deaths_row("6")])
    missing_column_csv = csv_file(DEATHS_HEADER[:-1], [deaths_row()])
    return raw_archive_rows(
        (
            1,
            1,
            "raw/all.zip",
            zip_file(
                release_files(
                    [deaths_row(), deaths_row(cause="K70"), deaths_row(sex=None)]
                )
            ),
        ),
        (
            1,
            2,
            "raw/all.zip",
            zip_file({f"data/{name}": data for name, data in dirty_files.items()}),
        ),
        (
            1,
            2,
            "raw/patch.zip",
            zip_file([("Morticd10_part1", b"lost"), ("Morticd10_part1", patch_csv)]),
        ),
        (1, 2, "raw/Docs.zip", zip_file({**documents, "x/y/z/pop": b"loses by path"})),
        (1, 3, "raw/all.zip", zip_file(release_files())),
        (1, 3, "raw/cut.zip", uncompressed_zip[:-30]),
        (1, 3, "raw/empty.zip", b""),
        (
            1,
            3,
            "raw/flipped.zip",
            uncompressed_zip.replace(b"checksummed", b"checksumMed"),
        ),
        (1, 4, "tmp/all.zip", zip_file(release_files())),
        (1, 4, "raw/all.ZIP", zip_file(release_files())),
        (1, 5, "raw/nothing.zip", zip_file({})),
        (
            2,
            1,
            "raw/all.zip",
            zip_file(release_files(MortIcd7=None, Morticd7=missing_column_csv)),
        ),
        (
            2,
            2,
            "raw/all.zip",
            zip_file(release_files(Morticd10_part6=missing_column_csv)),
        ),
        (
            2,
            3,
            "raw/all.zip",
            zip_file(
                release_files([deaths_row(year="2009"), deaths_row(country="05020")])
            ),
        ),
        (
            2,
            4,
            "raw/all.zip",
            zip_file(release_files(country_codes=b"country,name\n1000,Elsewhere\n")),
        ),
        (2, 5, "raw/all.zip", zip_file(release_files(Morticd10_part3=b""))),
        (
            2,
            6,
            "raw/all.zip",
            zip_file(release_files([deaths_row(sex=None)], pop=dirty_files["pop"])),
        ),
        (3, 1, "raw/all.zip", zip_file(release_files())),
        (
            3,
            2,
            "raw/all.zip",
            zip_file(
                release_files(
                    country_codes=b'NAME,Country\n"Renamed, The",5020\n,5020\n'
                )
            ),
        ),
    )


def _make_page_rows() -> list[dict]:
    bodies = [
        None,
        "",
        """<a href="all.zip">1</a><A HREF='../all.zip?v=1&amp;w=2#top'>2</A><a href=//cdn.example/x/../cut.zip>3</a>""",
        """<!-- <a href="no.zip"> --><script>"<a href='no.zip'>"</script><STYLE a=b><a href=no.zip></style >
           <img alt="<a href='no.zip'>"><abbr href="no.zip"><a data-href="no.zip" name="no.zip"><a href="NO.ZIP">
           <a href="no.zip" href="about"><a href="no.zip" href><a title="href=no.zip > 1"\n href = "yes&#46;zip">
           <a href="first" HREF="é%20b.zip"/><a href="/d.zip/"><a href="?f=q.zip"><a href="#x.zip"><a href=b.zip/>
           <a href="ftp://host.example/a/./b.zip.sha256" hreflang=en> 1 < 2 <a href='it"s.zip'>""",
    ]
    release = {"site_id": 1, "run_date": _make_archive_rows()[4]["run_date"]}
    pages = itertools.product(
        ["https://site.example/data/list?page=2", "https://site.example", "no-scheme"],
        bodies,
    )
    rows = [
        {"page_id": page_id, **release, "url": url, "html": html}
        for page_id, (url, html) in enumerate(pages)
    ]
    for month in range(1, 10):
        page = {
            "page_id": 100 + month,
            "site_id": 2,
            "run_date": datetime.date(2024, month, 1),
        }
        html = "<a href=old/all.zip><a href=all.zip#top>" if month < 9 else None
        rows.append({**page, "url": "https://two.example/", "html": html})
    return rows


def _make_response_rows() -> list[dict]:
    valid_zip = zip_file(release_files())
    renamed_zip = zip_file(release_files(country_codes=b"country,name\n5020,Other\n"))
    # Each month lists the (attempt, status, content) responses for the overwritten link, then for the stored link.
    monthly_responses = [
        ([(1, 404, b"gone")], [(1, 200, valid_zip)]),
        ([(1, 200, b"stale")], [(1, 500, None), (1, 200, valid_zip)]),
        ([(1, None, None), (2, 200, None)], [(1, 200, valid_zip), (2, 599, None)]),
        (
            [(2, 304, None)],
            [
                (1, 200, b"cut"),
                (2, 200, zip_file(release_files([deaths_row("7")]))),
                (3, 400, None),
            ],
        ),
        ([], [(1, 200, valid_zip)]),
        ([(1, 200, valid_zip)], [(1, 204, None)]),
        ([(1, 200, valid_zip)], [(1, 200, renamed_zip), (2, 500, None)]),
    ]
    rows = [
        {
            "run_date": datetime.date(2024, month, 1),
            "url": f"https://two.example/{path}",
        }
        | dict(zip(("attempt", "status", "content"), response))
        for month, responses_per_url in enumerate(monthly_responses, 1)
        for path, responses in zip(("old/all.zip", "all.zip"), responses_per_url)
        for response in responses
    ]
    return [{"response_id": response_id, **row} for response_id, row in enumerate(rows)]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    regions = [
        ("5020", None),
        ("5020", "901"),
        ("5020", "902"),
        ("1000", None),
        ("2000", None),
        ("3000", None),
    ]
    deaths = _make_death_rows(
        regions, [*range(2001, 2007), *range(2008, 2018)], CAUSES, rng
    )
    deaths += [
        deaths_row(**{key: value})
        for key, values in EDGE_CASE_KEYS.items()
        for value in values
    ]
    deaths += [deaths_row(year="2011", sex="9")]
    deaths += [
        deaths_row(cell, cause=f"X{n:02}") for n, cell in enumerate(EDGE_CASE_CELLS)
    ]
    countries = [
        ("5020", "Australia"),
        ("5020", "Australia"),
        ("5020", "Australia "),
        ("1000", None),
        ("3000", "Ébor"),
    ]
    countries += [
        (None, "Nowhere"),
        ("05020", "Australia"),
        ("3000", "Zed"),
        ("", "Blank"),
    ]
    return write_tables(
        output_dir,
        deaths_icd10=deaths,
        deaths_icd9=_make_death_rows(
            regions[:4], [1998, 1999, 2001, 2010], CAUSES[:4], rng
        ),
        deaths_icd8=_make_death_rows(regions[:4], [1975, 1976, 1998], CAUSES[:3], rng),
        deaths_icd7=_make_death_rows(regions[3:], [1960], CAUSES[:3], rng),
        population=_make_population_rows(
            [*regions[:2], *regions[3:5]],
            [1975, *range(1999, 2004), *range(2005, 2017)],
            rng,
        ),
        country_codes=[
            {"country": country, "name": name} for country, name in countries
        ],
        cause_codes=_make_cause_code_rows(),
        death_updates=_make_update_rows(deaths, rng),
        raw_archives=_make_archive_rows(),
        download_pages=_make_page_rows(),
        download_responses=_make_response_rows(),
    )
