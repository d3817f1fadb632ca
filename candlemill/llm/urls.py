"""Column expressions for parsing URLs and extracting canonical links and redirects from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAMS_PATTERN = r"(?:^|&)(?:utm_[a-z]+|fbclid|gclid|ref)=[^&]*"

# Comments and scripts are matched outside the capture group, so tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that trivial variants compare equal; return null if it has no host.

    Strips the scheme, ``www.``, default ports, a trailing slash, tracking parameters and fragment.
    """
    domain = F.regexp_replace(host(url), r"^www\.|:(?:80|443)\z", "")
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMS_PATTERN, ""),
        "^&",
        "",
    )
    domain_and_path = F.concat(domain, F.regexp_replace(path(url), r"/\z", ""))
    return F.when(
        domain != "", F.concat_ws("?", domain_and_path, F.nullif(query, F.lit("")))
    )


def extract_alias_references(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        redirect = F.regexp_extract(
            _extract_attribute(tag, "content"), r"(?is)url\s*=\s*(.*)", 1
        )
        href = _extract_attribute(tag, "href")
        raw_target = F.when(is_canonical, href).when(
            is_refresh, _strip_quotes(redirect)
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(html, F.lit(_HEAD_TAGS_PATTERN), 1)
    candidate_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    return F.filter(
        F.transform(candidate_tags, extract_target), lambda reference: reference != ""
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL and return an absolute URL."""

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, f"(?s)^{pattern}", 0)

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    base_dir = F.regexp_extract(path(base), "(?s)^(.*)/", 1)
    ref_path = F.regexp_extract(reference, "^[^?#]*", 0)
    merged_path = F.concat_ws("/", base_dir, ref_path)
    segments = F.split(
        F.when(reference.startswith("/"), ref_path).otherwise(merged_path), "/"
    )
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    suffix = F.substr(reference, F.length(ref_path) + 1)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(extract_base_prefix("[^:]*:"), reference),
        )
        .when(reference.startswith("#"), base)
        .when(
            reference.startswith("?"),
            F.concat(extract_base_prefix("[^?#]*"), reference),
        )
        .otherwise(
            F.concat(extract_base_prefix(".*?://[^/?#]*"), resolved_path, suffix)
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    return _strip_quotes(
        F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    )


def _strip_quotes(value: Column) -> Column:
    return F.btrim(value, F.lit("\"' \t\r\n"))
