"""Extract URL components from any string. Nulls and strings without `://` give empty components."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailback.llm.columns import null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the host (after the first `://`, up to `/`, `?` or `#`), lowercasing ASCII only."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to `?` or `#`)."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def extract_query(url: Column) -> Column:
    """Return the query string, including the leading `?`, up to `#`."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3)
