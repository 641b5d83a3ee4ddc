"""URL predicates and version-name patterns.

All are built-in string and regex expressions (Java regex), so they run in
generated code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Root of the API whose links a walk follows, and of its web pages.
API_ROOT = "https://api.codehub.example/"

# Tag and ref patterns. \d is ASCII only in Java regex; \z is the very end,
# so a name with a trailing newline is not a plain release.
STABLE = r"^v?\d+\.\d+\.\d+\z"
PRERELEASE = r"(?i)(^|[^a-z])(dev|rc|alpha|beta)([^a-z]|\z)"
SEMVER = r"^v?(\d+)\.(\d+)\.\d+"
VERSION_REF = r"^v\d+\.\d+\.\d+"


def _is_str(dtype: Column | None) -> Column:
    return F.lit(True) if dtype is None else (dtype == "str")


def contains_http(value: Column, dtype: Column | None = None) -> Column:
    """A string value holding 'http' anywhere, case-sensitively; never NULL."""
    return F.coalesce(_is_str(dtype) & value.contains("http"), F.lit(False))


def is_api_url(value: Column, dtype: Column | None = None,
               api_root: str = API_ROOT) -> Column:
    """A string value starting with the API root; never NULL."""
    return F.coalesce(_is_str(dtype) & value.startswith(api_root), F.lit(False))


def is_template_url(value: Column, dtype: Column | None = None) -> Column:
    """A string value holding both '{' and '}' in any order; never NULL."""
    return F.coalesce(_is_str(dtype) & value.contains("{") & value.contains("}"),
                      F.lit(False))


def is_followable(value: Column, dtype: Column | None = None,
                  api_root: str = API_ROOT) -> Column:
    """An API link that a walk fetches: an API URL that is not a template."""
    return is_api_url(value, dtype, api_root) & ~is_template_url(value, dtype)


def matches(name: Column, pattern: str) -> Column:
    """Regex test with NULL read as no match."""
    return F.coalesce(name.rlike(pattern), F.lit(False))


def version_part(name: Column, group: int) -> Column:
    """Group ``group`` of SEMVER as a canonical integer string.

    Leading zeros are removed instead of casting, so arbitrarily long digit
    runs still compare as the integers they spell. NULL when not SEMVER.
    """
    raw = F.regexp_extract(name, SEMVER, group)
    return F.when(matches(name, SEMVER), F.regexp_replace(raw, r"^0+(?=\d)", ""))
