"""Column expressions for years, months, quarters and dates.

By convention, a month is represented by its first day and a quarter by its last day.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridseries.functions.numbers import coerce_number
from gridseries.functions.text import strip_text

# Frequency, month and quarter labels as they appear in the source workbooks.
MONTHLY = "Mensual"
QUARTERLY = "Trimestral"
MONTH_LABELS = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)
QUARTER_LABELS = ("I", "II", "III", "IV")

# The full years that a nanosecond timestamp can represent. Anything out of range is a typo, such as 20188.
FIRST_YEAR = 1678
LAST_YEAR = 2261

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DAY_FIRST_DATE = r"\A(\d\d)/(\d\d)/(\d{4})\z"


def _label_position(label: Column, labels: Sequence[str]) -> Column:
    entries = ", ".join(
        f"'{name}', {position}" for position, name in enumerate(labels, start=1)
    )
    return F.try_element_at(F.expr(f"map({entries})"), label)


def month_number(label: Column) -> Column:
    """Map a trimmed month label to 1-12, or null if unrecognized. Case-sensitive."""
    return _label_position(label, MONTH_LABELS)


def quarter_number(label: Column) -> Column:
    """Map a trimmed quarter label to 1-4, or null if unrecognized. Case-sensitive."""
    return _label_position(label, QUARTER_LABELS)


def stated_year(label: Column) -> Column:
    """Extract the leading four-digit year from a trimmed label such as ``2024p``, or null if there is none."""
    return F.regexp_substr(label, F.lit(r"\A\d{4}(?!\d)")).cast("int")


def parse_year(text: Column, provisional: bool = False) -> Column:
    """Parse a year cell as a number. With ``provisional``, also accept labels such as ``2024p``."""
    number = coerce_number(text)
    return F.coalesce(number, stated_year(strip_text(text))) if provisional else number


def valid_year(number: Column) -> Column:
    """Truncate the number to an integer year, or return null if it is outside the supported range."""
    return F.when(
        (number >= FIRST_YEAR) & (number < LAST_YEAR + 1), number.try_cast("int")
    )


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if ``month`` is not in 1-12."""
    return F.make_date(year, F.when(month.between(1, 12), month), F.lit(1))


def quarter_end(year: Column, quarter: Column) -> Column:
    """Return the last day of the calendar quarter, or null if ``quarter`` is not in 1-4."""
    return F.last_day(month_start(year, quarter * 3))


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as a label such as ``2005-03``."""
    return F.concat(
        year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
    )


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a label such as ``2005Q1``."""
    return F.concat(year.cast("string"), F.lit("Q"), quarter.cast("string"))


def infer_frequency(date: Column) -> Column:
    """Infer the frequency from the date: monthly for a month start, quarterly for a quarter end, otherwise null."""
    is_quarter_end = (date == F.last_day(date)) & F.month(date).isin(3, 6, 9, 12)
    return F.when(F.dayofmonth(date) == 1, MONTHLY).when(is_quarter_end, QUARTERLY)


def month_index(date: Column) -> Column:
    """Return months since year 0, a common time index for monthly and quarterly series with 12 steps per year."""
    return F.year(date) * 12 + F.month(date) - 1


def months_per_period(frequency: Column) -> Column:
    """Return 1 for a monthly series and 3 for a quarterly series."""
    return F.when(frequency == MONTHLY, 1).otherwise(3)


def period_date(index: Column, frequency: Column) -> Column:
    """Convert the ``month_index`` of a period's last month to its date: the month start or the quarter end."""
    first_day = F.add_months(F.expr("DATE '2000-01-01'"), index - 2000 * 12)
    return F.when(frequency == MONTHLY, first_day).otherwise(F.last_day(first_day))


def coerce_date(text: Column, day_first: bool = False) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` as a date, or null if invalid. ``day_first`` also accepts ``dd/MM/yyyy``."""
    iso_text = (
        F.regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1") if day_first else text
    )
    return F.when(iso_text.rlike(_ISO_DATE), iso_text.substr(1, 10).try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would be shifted by the system and session time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def format_timestamp(timestamp: Column, separator: str = " ") -> Column:
    """Format a date or ``timestamp_ntz`` with second precision, regardless of the session time zone."""
    return F.replace(
        timestamp.cast("timestamp_ntz").cast("string").substr(1, 19),
        F.lit(" "),
        F.lit(separator),
    )
