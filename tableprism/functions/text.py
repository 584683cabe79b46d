"""Text column expressions: white space, null tokens, strict number syntax, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The CSV reader's default missing-value markers, compared exactly and
# case-sensitively: the empty string, NA, N/A, n/a, <NA>, #NA, #N/A, #N/A N/A,
# NULL, null, None, NaN, nan, -NaN, -nan, 1.#IND, -1.#IND, 1.#QNAN, -1.#QNAN.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The spellings the reader accepts as booleans.
TRUE_TOKENS = ("True", "TRUE", "true")
FALSE_TOKENS = ("False", "FALSE", "false")

# Strict syntax for inferred numbers: an integer is an optional sign and digits;
# a decimal adds an optional point and exponent, or is inf/infinity in any case.
INT_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))$"

_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, CR, LF included)."""
    return F.regexp_replace(c, _EDGE_WHITE_SPACE, "")


def cut(c: Column, width: int) -> Column:
    """The first ``width`` characters (code points)."""
    return F.substring(c, 1, width)


def null_tokens_to_null(c: Column, tokens=NULL_TOKENS) -> Column:
    """A value equal to one of ``tokens`` becomes null; anything else is kept."""
    return F.when(~c.isin(*tokens), c)


def replace_all(c: Column, search: str, replacement: str) -> Column:
    """Replace every occurrence of ``search``, literally and case-sensitively."""
    return F.replace(c, F.lit(search), F.lit(replacement))


def report_name(file_key: Column, zone: str = "raw-data/") -> Column:
    """The key without its leading raw-zone prefix (unchanged when absent)."""
    return F.when(file_key.startswith(zone), F.substring(file_key, len(zone) + 1, 1 << 30)).otherwise(file_key)


def report_key(file_key: Column, flatten: bool = False, zone: str = "raw-data/",
               reports: str = "reports/") -> Column:
    """Where a file's profile report is saved.

    ``flatten=False`` keeps the directories below the raw zone; ``flatten=True``
    keeps only the part after the last '/'. Every '.csv' becomes
    '_results.json' (case-sensitive, so '.CSV' stays).
    """
    name = F.substring_index(file_key, "/", -1) if flatten else report_name(file_key, zone)
    return F.concat(F.lit(reports), replace_all(name, ".csv", "_results.json"))
