"""Parsing of timestamps in mixed formats and time zones to UTC, and extraction of UTC date parts.

Parsing has three steps: :func:`time_fields` splits the string, :func:`epoch_seconds` converts the
fields to Unix time, and :func:`instant` validates the range. A single regex covers all formats,
because trying each format in turn would throw a Java exception for every failed attempt.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    regexp_replace,
    split,
    substring,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    upper,
    when,
)

from meterwash.functions.text import holds
from meterwash.functions.vocabulary import LARGE_SKEW_SECONDS

SECONDS_PER_DAY = 86_400
# Supported range: the first second of year 1 through the last second of year 9999.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

MONTHS = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)
MONTH_NAME_PATTERN = "|".join([*MONTHS, "SEPT", *(name[:3] for name in MONTHS)])

# Date patterns, each with the order of its year, month and day groups. The first match takes precedence.
DATE_FORMATS = (
    (r"(\d{4})-(\d\d?)-(\d\d?)", "ymd"),
    (r"(\d{4})/(\d\d?)/(\d\d?)", "ymd"),
    (r"(\d\d)-(\d\d)-(\d{4})", "dmy"),
    (r"(1[3-9]|[2-9]\d)/(\d\d?)/(\d{4})", "dmy"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "mdy"),
    (rf"({MONTH_NAME_PATTERN}) (\d\d?),? (\d{{4}})", "mdy"),
    (rf"(\d\d?)[- ]({MONTH_NAME_PATTERN})[- ](\d{{4}})", "dmy"),
)

_HOUR = r"(?:[01]\d|2[0-3])"
_OFFSET = rf"[+-]{_HOUR}:?[0-5]\d"
# Hours above 23 are only corrected after a space separator, so a T must be followed by a valid hour.
_TIME_PATTERN = rf"(?: |T(?={_HOUR}:|\d:))(\d\d?):([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?(?: ?([AP]M|Z|UTC|{_OFFSET}))?"
_FIXED_WIDTH_PATTERN = (
    rf"\A\d{{4}}(?:-\d\d-|/\d\d/)\d\d[ T]{_HOUR}:[0-5]\d:[0-5]\d(?:Z|{_OFFSET})?\z"
)
_FIXED_WIDTH_FIELDS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2), (20, 6))


def build_regex_replacement(
    formats: tuple[tuple[str, str], ...], field_codes: str
) -> str:
    """Build a regex replacement that emits the fields in ``field_codes``, comma-separated, for any of ``formats``.

    Capture groups of unmatched formats are empty, so each field is simply the concatenation
    of all the groups that can capture it.
    """
    group_codes = "".join(order for _, order in formats)
    return ",".join(
        "".join(f"${i}" for i, code in enumerate(group_codes, 1) if code == field)
        for field in field_codes
    )


def time_fields(text: Column) -> Column:
    """Split a timestamp into a string array of year, month, day, hour, minute, second and suffix (AM, PM or zone).

    Missing fields are empty strings, as are all fields if the format is unrecognized. Most exports use
    fixed-width ISO timestamps, which are sliced by position at a third of the cost.
    """
    date_pattern = "|".join(pattern for pattern, _ in DATE_FORMATS)
    replacement = build_regex_replacement(
        (*DATE_FORMATS, (_TIME_PATTERN, "HMSz")), "ymdHMSz"
    )
    delimited = regexp_replace(
        upper(text),
        rf"(?s)\A(?:(?:{date_pattern})(?:{_TIME_PATTERN})?\z|.*)",
        replacement,
    )
    fixed_width_fields = array(
        *(substring(text, start, length) for start, length in _FIXED_WIDTH_FIELDS)
    )
    return when(text.rlike(_FIXED_WIDTH_PATTERN), fixed_width_fields).otherwise(
        split(delimited, ",")
    )


def parse_int_or_default(digits: Column, default: Column | int | None) -> Column:
    """Parse a digit string as an integer, returning ``default`` if it is empty."""
    return when(digits != "", digits.cast("int")).otherwise(default)


def parse_month(month: Column) -> Column:
    """Parse an uppercase month name as 1 to 12, or a digit string as its integer value; null if empty."""
    abbreviations = lit(",".join(name[:3] for name in MONTHS))
    return when(
        month >= "A", find_in_set(substring(month, 1, 3), abbreviations)
    ).otherwise(parse_int_or_default(month, None))


def epoch_day(year: Column, month: Column, day: Column) -> Column:
    """Convert a four-digit year, month number and day to days since the Unix epoch; null for an invalid date."""
    hyphen = lit("-")
    return unix_date(concat(year, hyphen, month, hyphen, day).try_cast("date")).cast(
        "bigint"
    )


def to_24_hour(hour: Column, suffix: Column) -> Column:
    """Convert an hour to 24-hour format, returning null if an hour above 12 has an AM or PM suffix."""
    pm_offset = when(suffix == "PM", 12).otherwise(0)
    return when(~suffix.isin("AM", "PM"), hour).when(hour <= 12, hour % 12 + pm_offset)


def parse_offset_seconds(zone: Column) -> Column:
    """Convert a UTC offset such as ``+HH:MM`` or ``-HHMM`` to seconds; 0 for any other string."""
    is_positive = zone.startswith("+")
    abs_offset = (
        substring(zone, 2, 2).cast("int") * 3600
        + substring(zone, -2, 2).cast("int") * 60
    )
    return when(
        is_positive | zone.startswith("-"),
        abs_offset * when(is_positive, 1).otherwise(-1),
    ).otherwise(0)


def epoch_seconds(fields: Column, carry_day: bool = False) -> Column:
    """Convert the output of :func:`time_fields` to seconds since the Unix epoch; null for an invalid date or time.

    Some meters do not reset the hour at midnight. Hours 24 to 47 wrap to 0 to 23 on the same date, or
    roll over to the next day if ``carry_day`` is set.
    """
    year, month, day, hour, minute, second, suffix = (
        fields[index] for index in range(7)
    )
    raw_hour = parse_int_or_default(hour, 0)
    days = epoch_day(year, parse_month(month), day)
    if carry_day:
        days += floor(raw_hour / 24)
    second_of_day = (
        to_24_hour(raw_hour % 24, suffix) * 3600
        + parse_int_or_default(minute, 0) * 60
        + parse_int_or_default(second, 0)
    )
    return when(
        raw_hour < 48,
        days * SECONDS_PER_DAY + second_of_day - parse_offset_seconds(suffix),
    )


def instant(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_seconds(
        when(seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), seconds)
    )


def parse_failed(cell: Column, parsed: Column) -> Column:
    """Return whether a non-null raw value was parsed to null."""
    return cell.isNotNull() & parsed.isNull()


def without_skew(time: Column, skew: Column) -> Column:
    """Subtract the clock skew, truncated to whole seconds, from a timestamp.

    The timestamp is unchanged if the skew is null or the result would fall outside the years 1 to 9999.
    """
    skew_seconds = when(
        F.abs(skew) < MAX_EPOCH_SECOND - MIN_EPOCH_SECOND + 1, skew.cast("bigint")
    )
    return coalesce(instant(unix_seconds(time) - skew_seconds), time)


def is_large_skew(skew: Column, above: float = LARGE_SKEW_SECONDS) -> Column:
    """Return whether the absolute clock skew exceeds ``above`` seconds."""
    return holds(F.abs(skew) > above)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def truncate_to_utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(time), "month")


def format_utc(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS+00:00``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(time), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(utc_ntz.cast("string"), lit("+00:00"))
