"""URL, domain and public suffix parsing using only built-in Spark functions."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
PUBLIC_SUFFIXES = frozenset(
    "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "gov.br gov.uk org.br org.uk".split()
)


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, lowercasing A-Z; empty if none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without query or fragment; empty if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def host_name(host: Column) -> Column:
    """Strip user info, port and trailing dot so that variants of a host share one reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def public_suffix(
    hostname: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return the longest matching suffix, falling back to the last label; empty for an IP address."""
    return F.when(_is_ip_address(hostname), "").otherwise(
        _extract_suffix(hostname, suffixes, extra_labels=0)
    )


def registered_domain(
    hostname: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return the public suffix plus one label (eTLD+1). IP addresses are returned unchanged."""
    return F.when(_is_ip_address(hostname), hostname).otherwise(
        _extract_suffix(hostname, suffixes, extra_labels=1)
    )


def _is_ip_address(hostname: Column) -> Column:
    return hostname.rlike(r"\A(\[|[\d.]+\z)")


def _extract_suffix(
    hostname: Column, suffixes: Collection[str], extra_labels: int
) -> Column:
    result = F.substring_index(hostname, ".", -1 - extra_labels)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        has_known_suffix = F.substring_index(hostname, ".", -num_labels).isin(
            sorted(suffixes)
        )
        candidate = F.substring_index(hostname, ".", -num_labels - extra_labels)
        result = F.when(has_known_suffix, candidate).otherwise(result)
    return result
