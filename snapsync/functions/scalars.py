"""Column helpers for code checks, derived values and export formats.

All are compositions of built-in functions, so they run in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def starts_with_digit(col: Column) -> Column:
    """TRUE where the first character is 0-9; NULL gives FALSE."""
    return F.coalesce(F.substring(col, 1, 1).isin([str(i) for i in range(10)]), F.lit(False))


def has_length(col: Column, n: int) -> Column:
    """TRUE where the value has exactly ``n`` characters; NULL gives FALSE."""
    return F.coalesce(F.char_length(col) == n, F.lit(False))


def upper_equals(col: Column, value: str) -> Column:
    """TRUE where ``upper(col) = value``; NULL gives FALSE."""
    return F.coalesce(F.upper(col) == F.lit(value), F.lit(False))


def round4(col: Column) -> Column:
    """Round a double half up to 4 places from its shortest decimal text form.

    Casting a double to a decimal goes through the double's shortest decimal
    text, so 0.123450 becomes 0.1235, not the binary value's 0.1234.
    """
    return col.cast(T.DecimalType(10, 4))


def strip_spaces(col: Column) -> Column:
    """Remove every space character and turn NULL into ''."""
    return F.coalesce(F.replace(col, F.lit(" "), F.lit("")), F.lit(""))


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate with NULL read as '', so the result is never NULL."""
    return F.concat(*[F.coalesce(c, F.lit("")) for c in cols])


def quoted(col: Column) -> Column:
    """Wrap a string in double quotes, doubling inner quotes; NULL stays NULL."""
    return F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))


def export_value(col: Column, dtype: T.DataType, date_pattern: str = "dd-MMM-yy") -> Column:
    """Text of one value in a change file.

    Strings are quoted with inner quotes doubled, numbers plain, dates in
    ``date_pattern`` with English month names; a NULL date is empty and a NULL
    string or number is the literal ``null``.
    """
    if isinstance(dtype, T.StringType):
        return F.coalesce(quoted(col), F.lit("null"))
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.date_format(col, date_pattern), F.lit(""))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(F.date_format(col, f"{date_pattern} HH:mm:ss"), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit("null"))


def null_text(col: Column) -> Column:
    """The value as text, or the literal ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))
