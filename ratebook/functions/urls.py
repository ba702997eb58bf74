"""Helpers for resolving a link's href to an absolute URL.

``urllib.parse.urljoin`` is not used because it deviates from RFC 3986: it drops empty queries and
path segments, and leaves dot segments in URLs that are already absolute.
"""

import html
import re
from html.entities import html5

# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PARTS_RE = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(.*)", re.DOTALL
)
_HTML_ENTITY_RE = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z][A-Za-z0-9]*[;=]?))"
)


def decode_attribute(value: str) -> str:
    """Decode HTML entities as browsers do in attribute values, where ``&copy=1`` stays a query parameter."""
    return _HTML_ENTITY_RE.sub(
        lambda match: (
            html.unescape(match[0]) if not match[1] or match[1] in html5 else match[0]
        ),
        value,
    )


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix(root).split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return root + "/".join(resolved_segments)


def resolve_url(base_url: str, href: str) -> str | None:
    """Resolve ``href`` against ``base_url`` to an absolute URL. Return None if neither has a scheme."""
    scheme, authority, path, query, fragment = _URL_PARTS_RE.fullmatch(href).groups()
    base_scheme, base_authority, base_path, base_query, _ = _URL_PARTS_RE.fullmatch(
        base_url
    ).groups()
    if not scheme and not base_scheme:
        return None
    if scheme or authority:
        return (
            (scheme or base_scheme)
            + authority
            + _remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return (
            base_scheme + base_authority + base_path + (query or base_query) + fragment
        )
    if not path.startswith("/"):
        base_dir = (
            "/"
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1]
        )
        path = base_dir + path
    return base_scheme + base_authority + _remove_dot_segments(path) + query + fragment


def get_last_path_segment(url: str) -> str:
    """Return the last segment of the URL's path, without query or fragment."""
    return _URL_PARTS_RE.fullmatch(url)[3].rpartition("/")[2]
