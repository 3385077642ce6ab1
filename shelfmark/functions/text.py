"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAKS = r"[\r\n\t]+"
CONTROL_AND_FORMAT_CHARACTERS = r"[\p{Cc}\p{Cf}]+"


def collapse_breaks(text: Column | str) -> Column:
    """Replace each run of CR, LF and TAB with a single space, without trimming."""
    return F.regexp_replace(text, LINE_BREAKS, " ")


def strip_invisible(text: Column | str) -> Column:
    """Remove control and format characters, such as zero-width joiners and soft hyphens."""
    return F.regexp_replace(text, CONTROL_AND_FORMAT_CHARACTERS, "")


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def fold_case(text: Column | str) -> Column:
    """Case-fold text for case-insensitive comparison, including matching the German sharp s to SS."""
    return F.lower(F.upper(F.lower(text)))
