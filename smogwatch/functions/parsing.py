"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never fail a job on a bad value: bad input gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may stand around a number; casts skip it too, so no text is trimmed first.
WHITESPACE = r"[ \t\r\n\f]*"
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
NUMBER_PATTERN = rf"^{WHITESPACE}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){WHITESPACE}\z"
# Compact observation time yyyyMMddHHmmss.
COMPACT_TIME_PATTERN = r"^[0-9]{14}\z"
# A JSON number, which may carry an exponent, or the same as text.
JSON_NUMBER_PATTERN = rf"^{WHITESPACE}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE}\z"
# The text that marks a missing measure in the landed files.
MISSING_MARK = "mq"

# Exact type used to average measures before rounding: 18 digits before the point and 15 after it.
MEASURE_DECIMAL = "decimal(33,15)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def obs_time(date_text) -> Column:
    """Timestamp (no time zone) of a yyyyMMddHHmmss text, or null when it is not a real time.

    Only a text of exactly 14 digits is accepted, and the timestamp is built
    from its fields, which rejects impossible days, hours and minutes; second
    60 is rejected too rather than rolled into the next minute. A day is
    never found as a substring.
    """
    d = _c(date_text)
    shaped = d.rlike(COMPACT_TIME_PATTERN) & (F.substring(d, 13, 2) < F.lit("60"))
    wall = F.try_make_timestamp_ntz(
        F.substring(d, 1, 4).cast("int"),
        F.substring(d, 5, 2).cast("int"),
        F.substring(d, 7, 2).cast("int"),
        F.substring(d, 9, 2).cast("int"),
        F.substring(d, 11, 2).cast("int"),
        F.substring(d, 13, 2).cast("decimal(8,6)"),
    )
    return F.when(shaped, wall)


def obs_day(date_text) -> Column:
    """Calendar day of a valid yyyyMMddHHmmss text, else null."""
    return F.to_date(obs_time(date_text))


def is_number_text(text, pattern: str = NUMBER_PATTERN) -> Column:
    """True when the text, white space around it aside, is a finite decimal number."""
    return F.coalesce(_c(text).rlike(pattern), F.lit(False))


def measure_double(text) -> Column:
    """A measure as a double: null for mq, empty, null or non-numeric text."""
    return F.when(is_number_text(text), _c(text).try_cast("double"))


def measure_decimal(text, dtype: str = MEASURE_DECIMAL) -> Column:
    """A measure as an exact decimal, for exact means; null when not a number."""
    return F.when(is_number_text(text), _c(text).try_cast(dtype))


def measure_state(text) -> Column:
    """Classify a measure text as mq, bad (neither mq nor a number, empty or null) or value."""
    c = _c(text)
    return (
        F.when(c == F.lit(MISSING_MARK), F.lit("mq"))
        .when(is_number_text(c), F.lit("value"))
        .otherwise(F.lit("bad"))
    )


def round_half_away(value, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero (Spark's decimal round is HALF_UP)."""
    return F.round(_c(value), scale)


def exact_mean(values, scale: int = 2) -> Column:
    """Aggregate: exact decimal mean of the non-null values, rounded half away from zero.

    The sum is exact and the quotient keeps two decimals more than the values,
    so no mean of up to 100 values is rounded twice across a half.
    """
    v = _c(values)
    return round_half_away(F.sum(v).try_cast("decimal(36,15)") / F.count(v), scale)


def file_month(source_file) -> Column:
    """First day of the month named by a landed file, synop.YYYYMM.csv.gz."""
    ym = F.regexp_extract(_c(source_file), r"([0-9]{6})", 1)
    return F.try_to_date(F.concat(ym, F.lit("01")), "yyyyMMdd")


def month_start(day) -> Column:
    return F.trunc(_c(day), "month")


def month_key(day) -> Column:
    """Zero-padded YYYYMM key of a day."""
    return F.date_format(_c(day), "yyyyMM")


def day_key(day) -> Column:
    """Zero-padded ISO YYYY-MM-DD key of a day."""
    return F.date_format(_c(day), "yyyy-MM-dd")


def reading_file_name(day) -> Column:
    """Name of the landed monthly file holding a day's readings."""
    return F.concat(F.lit("synop."), month_key(day), F.lit(".csv.gz"))


def iso_date(text) -> Column:
    """Strict ISO yyyy-MM-dd date, null when invalid."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def number(text) -> Column:
    """Text (or JSON number text, exponent allowed) as a double; null when not numeric."""
    return F.when(is_number_text(text, JSON_NUMBER_PATTERN), _c(text).try_cast("double"))


def alert_label(word, prefix: str = "M") -> Column:
    """0 (alert) when the quality word as stored starts with the prefix, else 1; null for null."""
    w = _c(word)
    return F.when(w.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(w.startswith(prefix), F.lit(0)).otherwise(F.lit(1))
    )
