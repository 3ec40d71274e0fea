"""Lenient URL parsing, since crawls contain many URLs that a strict parser would reject."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if null or without `://`."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path unchanged, from the end of the host up to `?` or `#`. Empty if null or without `://`."""
    return _extract_url_part(url, 2)


def domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, keeping only those with at most `max_labels` labels."""
    label_counts = F.sequence(F.lit(1), F.lit(max(max_labels, 1)))
    return F.array_distinct(
        F.transform(
            label_counts,
            lambda n: F.call_function("substring_index", host, F.lit("."), -n),
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
