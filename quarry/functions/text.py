"""String column expressions: trimming, URL hosts and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(c, chars: str = " \t\r") -> Column:
    """Remove trailing characters from ``chars`` (default spaces, tabs, CR).

    ``trim`` removes only spaces, so tabs and carriage returns need a regex.
    """
    return F.regexp_replace(_col(c), f"[{_escape(chars)}]+$", "")


def strip_both(c, chars: str = " \t") -> Column:
    """Remove leading and trailing characters from ``chars``."""
    cls = _escape(chars)
    return F.regexp_replace(_col(c), f"^[{cls}]+|[{cls}]+$", "")


def _escape(chars: str) -> str:
    return chars.replace("\\", "\\\\").replace("]", "\\]").replace("\t", "\\t").replace("\r", "\\r")


def normalized_address(url) -> Column:
    """URL with surrounding spaces and tabs removed, in lower case."""
    return F.lower(strip_both(url))


def url_host(url) -> Column:
    """Lower-cased text between '://' and the next '/', '?' or the end.

    Null when the URL is null or holds no '://'.  Surrounding white space is
    removed first.
    """
    u = strip_both(url, " \t\r\n")
    return F.when(F.instr(u, "://") > 0, F.lower(F.regexp_extract(u, "://([^/?]*)", 1)))
