"""Format and normalize meter labels: ``MTR-`` followed by a number of at least five digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.functions.numeric import as_column

_PREFIX = "MTR-"
_DIGITS = 5

# Matches leading spaces, the case-insensitive prefix, an optional ASCII or Unicode hyphen, then the number.
_MALFORMED_LABEL_PATTERN = r"^ *[Mm][Tt][Rr][-\u2010-\u2015]?0*([0-9]+)"


def format_meter_label(meter_number: Column | str) -> Column:
    """Format a numeric or string meter number as a zero-padded label. Longer numbers are never truncated."""
    text = as_column(meter_number).cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    padding = F.repeat(F.lit("0"), _DIGITS - F.length(text))
    return F.concat(F.lit(_PREFIX), sign, padding, F.substring_index(text, "-", -1))


def repair_label(label: Column | str) -> Column:
    """Normalize a malformed label to its canonical form, or return null if it cannot be parsed."""
    # Keep the number as a string: trailing junk digits could overflow any integer type.
    digits = F.regexp_extract(label, _MALFORMED_LABEL_PATTERN, 1)
    return F.when(digits != "", format_meter_label(digits))
