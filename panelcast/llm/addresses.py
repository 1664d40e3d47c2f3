"""Extract the URL components used to group pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common second-level domains under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|go|gob|gov|ne|net|or|org"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if absent."""
    pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
    )
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(".")), F.lit("")
    )


def extract_domain(host: Column) -> Column:
    """Return the registered domain, using a heuristic instead of the Public Suffix List."""
    has_two_label_suffix = host.rlike(rf"\.({_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}$")
    return (
        F.when(extract_tld(host).isNull(), host)
        .when(has_two_label_suffix, F.substring_index(host, ".", -3))
        .otherwise(F.substring_index(host, ".", -2))
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null for IP addresses and hostnames without a dot."""
    return F.nullif(F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1), F.lit(""))
