"""Tests for link extraction and URL resolution. All pages and URLs are synthetic."""

import pytest

from ratebook.functions.urls import decode_attribute, resolve_url
from ratebook.sources.pages import extract_archive_links
from tests.compare import assert_same_rows, physical_plan
from tests.tables import START_TIME, arrow_table


def _make_pages_df(spark, *bodies: str):
    page = {
        "site_id": 1,
        "run_date": START_TIME.date(),
        "url": "https://site.example/data/",
    }
    rows = [
        {**page, "page_id": page_id, "html": html}
        for page_id, html in enumerate(bodies)
    ]
    return spark.createDataFrame(arrow_table("download_pages", rows))


@pytest.mark.parametrize(
    ("href", "expected"),
    [
        ("g:h", "g:h"),
        ("g", "http://a/b/c/g"),
        ("g/", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../../g", "http://a/g"),
        ("/./g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("http:g", "http:g"),
        ("g//h?#", "http://a/b/c/g//h?#"),
        ("HTTPS://x/y/../é%20z", "HTTPS://x/é%20z"),
    ],
)
def test_resolve_url_follows_rfc_3986(href, expected):
    assert resolve_url("http://a/b/c/d;p?q", href) == expected


def test_query_parameters_are_not_decoded_as_html_entities():
    assert (
        decode_attribute("a&#46;zip?x=&eacute;&amp;y=&#x41&copy=1&region=2")
        == "a.zip?x=é&y=A&copy=1&region=2"
    )


def test_link_extraction_handles_long_and_unterminated_markup_without_shuffle(spark):
    long_page = (
        "<!--" + "-x" * 500_000 + "--><a " + "b='c' " * 100_000 + "href=end.zip>"
    )
    unterminated_pages = [
        "<!-- <a href=a.zip>",
        "<script><a href=a.zip>",
        '<a href="a.zip',
        "<a href=a.zip",
        "<a " * 50_000,
    ]
    links_df = extract_archive_links(
        _make_pages_df(spark, long_page, *unterminated_pages)
    )

    assert_same_rows(links_df.select("page_id", "href"), [(0, "end.zip")])
    assert "Exchange" not in physical_plan(links_df)
