"""Column expressions for parsing URLs. All parts are empty if the URL is null or lacks ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _extract_part(url: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_part(url, "://([^/?#]*)"))


def extract_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_part(url, "://[^/?#]*([^?#]*)")


def extract_query(url: Column | str) -> Column:
    """Extract the query string, including the leading ``?`` and excluding any ``#`` fragment."""
    return _extract_part(url, "://[^?#]*([^#]*)")
