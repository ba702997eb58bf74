"""Extract archive links from a table of web pages.

Pages are scanned with Spark's built-in regex functions. Only the few hrefs that may point to an archive
are sent to a Python UDF for decoding and URL resolution.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pandas_udf,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from ratebook.functions import urls
from ratebook.sources.archives import ARCHIVE_SUFFIX, RAW_PREFIX

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_TAG_NAME_END = r"(?=[\s/>])"
# Match each markup construct in full, so anchors inside comments, scripts or attribute values are skipped.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style){_TAG_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_TAG_NAME_END}|\z)",
        rf"<a{_TAG_NAME_END}({_ATTRIBUTES})>",
        rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}",
        r"<[!?][^>]*+",
    ]
)
# Each href in a tag overwrites the capture group, so the last one is used.
_LAST_HREF = rf"(?i)\A(?:[\s/]++|href(?![^\s/=])(?:\s*+=\s*+)?+((?<!href){_ATTRIBUTE_VALUE}|)|{_ATTRIBUTE})*+"
_QUOTED_VALUE = r"""(?s)\A(["'])(.*)\1\z"""

_LINKS_TYPE = (
    "array<struct<href string, file_url string, file_name string, is_final boolean>>"
)


def _extract_candidate_hrefs(html_col: str, substring: str) -> Column:
    """Return the raw hrefs, in page order, of anchors containing ``substring`` or an entity that may encode it."""
    anchors = regexp_extract_all(html_col, lit(_MARKUP), 2)
    candidates = F.filter(
        anchors, lambda anchor: anchor.contains(substring) | anchor.contains("&")
    )
    return transform(
        candidates,
        lambda tag: regexp_replace(
            regexp_extract(tag, _LAST_HREF, 1), _QUOTED_VALUE, "$2"
        ),
    )


def _resolve_page_links(
    page_url: str, raw_hrefs: list[str], substring: str
) -> list[dict]:
    links = []
    for href in map(urls.decode_attribute, raw_hrefs):
        if substring in href:
            file_url = urls.resolve_url(page_url, href)
            links.append(
                {
                    "href": href,
                    "file_url": file_url,
                    "file_name": file_url and urls.get_last_path_segment(file_url),
                }
            )
    last_link_by_name = {link["file_name"]: link for link in links}
    for link in links:
        link["is_final"] = (
            last_link_by_name[link["file_name"]] is link if link["file_url"] else None
        )
    return links


def extract_archive_links(
    pages_df: DataFrame, substring: str = ARCHIVE_SUFFIX
) -> DataFrame:
    """Return one row per anchor whose decoded href contains ``substring``, with all page columns except ``html``.

    ``link_no`` starts at 1 on each page, ``file_url`` is the absolute URL and ``target_path`` is the raw object
    path it is saved to. ``is_final`` flags the page's last link to each target, which supersedes earlier ones.
    If the URL cannot be resolved, those last three columns and ``file_name`` are null. No shuffle is required.
    """

    @pandas_udf(_LINKS_TYPE)
    def resolve_links(page_urls: pd.Series, hrefs: pd.Series) -> pd.Series:
        return pd.Series(
            [_resolve_page_links(*page, substring) for page in zip(page_urls, hrefs)],
            dtype=object,
        )

    passthrough_cols = [name for name in pages_df.columns if name != "html"]
    links = posexplode(
        resolve_links("url", _extract_candidate_hrefs("html", substring))
    ).alias("place", "link")
    return (
        pages_df.where(col("html").isNotNull())
        .select(*passthrough_cols, links)
        .selectExpr(
            *passthrough_cols,
            "place + 1 AS link_no",
            "link.href",
            "link.file_url",
            "link.file_name",
            f"'{RAW_PREFIX}' || link.file_name AS target_path",
            "link.is_final",
        )
    )
