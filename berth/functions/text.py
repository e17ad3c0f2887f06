"""Text normalisation used by staging and lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(col) -> Column:
    """Trim ASCII spaces; an empty result becomes null. Other blanks (tabs, no-break spaces) stay."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c != F.lit(""), c)


def code(col) -> Column:
    """A code compares after trimming and upper-casing; empty becomes null."""
    return F.upper(clean(col))


def last_path_segment(col) -> Column:
    """File name part of a path written with forward slashes."""
    return F.regexp_extract(F.col(col) if isinstance(col, str) else col, r"([^/]*)$", 1)
