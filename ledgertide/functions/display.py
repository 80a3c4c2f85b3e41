"""Number formatting for reports and alerts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_two_decimals(col_name: str) -> Column:
    # Cast to double so that cents round the same way as in a spreadsheet or Python.
    return F.format_number(F.col(col_name).cast("double"), 2)


def format_thousands(col_name: str) -> Column:
    """Format a number with thousands separators, e.g. `1,234`."""
    return F.format_number(col_name, 0)


def format_usd(col_name: str) -> Column:
    """Format an amount as USD, e.g. `$1,234.50`."""
    return F.concat(F.lit("$"), _format_two_decimals(col_name))


def format_usd_or_dash(col_name: str) -> Column:
    """Format a positive amount as USD, e.g. `$1,234.50`, and anything else as a dash."""
    return F.when(F.col(col_name) > 0, format_usd(col_name)).otherwise("—")


def format_gwei(col_name: str) -> Column:
    """Format a Gwei value, e.g. `1,234.50 Gwei`."""
    return F.concat(_format_two_decimals(col_name), F.lit(" Gwei"))
