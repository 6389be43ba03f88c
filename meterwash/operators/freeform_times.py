"""Free-form timestamp parsing: weekday names, time zone abbreviations, two-digit years and partial dates.

Text is parsed in stages. Filler words are removed first, then the time of day and time zone are
extracted from any position, and the remainder must match a known date format. Text containing any
other token is marked unreadable rather than guessed at.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat_ws,
    date_add,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    upper,
    when,
)

from meterwash.functions import timestamps as times
from meterwash.functions.text import map_by_alias, first_matching_case
from meterwash.operators.standardize import RULES, Rule, standardize

# Time zone abbreviations keyed by UTC offset in minutes. Ambiguous ones resolve as follows: IST is
# India, CST is North America and BST is Britain.
ZONES_BY_OFFSET_MINUTES = {
    -600: ("HST",),
    -480: ("PST",),
    -420: ("MST", "PDT"),
    -360: ("CST", "MDT"),
    -300: ("EST", "CDT"),
    -240: ("EDT",),
    -180: ("BRT",),
    0: ("Z", "UT", "UTC", "GMT", "WET"),
    60: ("CET", "BST", "WEST"),
    120: ("EET", "CEST", "SAST"),
    180: ("MSK", "EEST"),
    330: ("IST",),
    480: ("SGT", "HKT", "AWST"),
    540: ("JST", "KST"),
    600: ("AEST",),
    660: ("AEDT",),
    720: ("NZST",),
    780: ("NZDT",),
}

_WEEKDAY = r"(?:MON|TUES?|WED(?:NES)?|THU(?:RS?)?|FRI|SAT(?:UR)?|SUN)(?:DAY)?"
# Regex replacements that normalize the text, applied in order.
_REWRITES = (
    (r"(?<=:\d\d:\d\d),(?=(?:\d{3}){1,3}(?!\d)|\d\d?(?:\z|Z| ?\+))", "."),
    (rf"\b{_WEEKDAY}\b\.?|\b(?:AT|ON|OF|THE)\b|(?<=\d)(?:ST|ND|RD|TH)\b|[,()]", " "),
    (r"(?<![A-Z])([AP])\.M\.?", "$1M"),
    (r"(?:\b12 )?\bNOON\b", "12:00"),
    (r"(?:\b12 )?\bMIDNIGHT\b", "0:00"),
    (r"\A(\d{8})[T ]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1 $2:$3:$4"),
    (r"\A(\d{8})[T ](\d\d)(\d\d)(?!\d)", "$1 $2:$3"),
    (r"(?U)(?<=\d)T(?=\d)|\s+", " "),
)

# UTC offset, captured as sign, hours and minutes. Needs a UTC or GMT prefix unless it follows the time of day.
_OFFSET = r"([+-])([01]?\d):?([0-5]\d)?(?!\d)"
_NAMED_OFFSET = f"(?:UTC|GMT){_OFFSET}"
# Captures hour, minute, second and AM/PM, then the UTC offset.
_TIME_PATTERN = (
    r"(?<![\d+]|UTC-|GMT-)(\d\d?)(?=:\d| ?[AP]M)(?::([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?)?(?![\d:])(?: ?([AP]M))?"
    f"(?: ?(?:UTC|GMT)?{_OFFSET})?"
)

_GAP = "[-/. ]"
_NAME = f"({times.MONTH_NAME_PATTERN})"
_NUMBER = r"(\d\d?)"
_YEAR = r"'?(\d{4}|\d\d)"
_DAY_OVER_TWELVE = r"(1[3-9]|[23]\d)"
# Date formats as (pattern, field order) pairs. The first match is used.
_DATE_FORMATS = (
    (rf"(\d{{4}}){_GAP}(\d\d?|{times.MONTH_NAME_PATTERN})(?:{_GAP}{_NUMBER})?", "ymd"),
    (r"((?:19|20)\d\d)(?:(\d\d)(\d\d))?", "ymd"),
    (rf"{_NUMBER}{_GAP}(\d{{4}})", "my"),
    (rf"{_DAY_OVER_TWELVE}{_GAP}{_NUMBER}(?:{_GAP}{_YEAR})?", "dmy"),
    (rf"{_NUMBER}{_GAP}{_DAY_OVER_TWELVE}{_GAP}{_YEAR}", "mdy"),
    (rf"{_NUMBER}/{_NUMBER}(?:/{_YEAR})?", "mdy"),
    (rf"{_NUMBER}{_GAP}{_NUMBER}{_GAP}{_YEAR}", "dmy"),
    (rf"{_NAME}{_GAP}*{_NUMBER}(?:{_GAP}+{_YEAR})?", "mdy"),
    (rf"(?:{_NUMBER}{_GAP}*)?{_NAME}(?:{_GAP}*{_YEAR})?", "dmy"),
)


def parse_freeform(
    df: DataFrame, zone_minutes: Mapping[int, tuple[str, ...]] = ZONES_BY_OFFSET_MINUTES
) -> DataFrame:
    """Add ``ts_utc``, its parse status ``reading``, and ``assumed``, the date parts that had to be inferred.

    ``reading`` is ``standard``, ``freeform``, ``unreadable`` or ``missing``. Years are inferred from
    ``received_at``, never the current date, so results are deterministic: a two-digit year resolves
    to the nearest century, and a date without a year to its most recent occurrence.
    """
    zone_pattern = rf"(?<![A-Z])(?:{'|'.join(name for names in zone_minutes.values() for name in names)})\b"
    rules = {
        **RULES,
        "wording": Rule(_normalize_freeform_text, "ts_text", "ts_fields"),
        "clock": Rule(_extract_time_fields, "wording"),
        "date": Rule(_extract_date_fields, "wording", zone=zone_pattern),
        "zone_seconds": Rule(
            _resolve_offset_seconds,
            "wording",
            "clock",
            zone=zone_pattern,
            zone_minutes=zone_minutes,
        ),
        "received_day": Rule(times.utc_date, "received_at"),
        "epoch_day": Rule(_resolve_epoch_day, "date", "received_day"),
        "epoch": Rule(
            _parse_epoch_seconds, "wording", "epoch_day", "clock", "zone_seconds"
        ),
        "ts_freeform": Rule(times.instant, "epoch"),
        "assumed": Rule(_get_assumed_date_parts, "date", "ts_freeform"),
    }
    status_cases = {
        "standard": isnotnull("ts_utc"),
        "freeform": isnotnull("ts_freeform"),
        "missing": isnull("ts"),
    }
    return (
        standardize(df, ["ts_utc", "ts_freeform", "assumed"], rules)
        .withColumns(
            {
                "ts_utc": coalesce("ts_utc", "ts_freeform"),
                "reading": first_matching_case(status_cases, "unreadable"),
            }
        )
        .drop("ts_freeform")
    )


def _normalize_freeform_text(text: Column, standard_fields: Column) -> Column:
    """Normalize free-form text. Returns null for standard formats, which are either already parsed or invalid."""
    normalized = when(standard_fields[0] == "", upper(text))
    for pattern, replacement in _REWRITES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized


def _extract_time_fields(wording: Column) -> Column:
    return split(
        regexp_replace(
            wording, rf"\A(?:.*?{_TIME_PATTERN})?.*", "$1,$2,$3,$4,$5,$6,$7"
        ),
        ",",
    )


def _extract_date_fields(wording: Column, zone: str) -> Column:
    remainder = regexp_replace(
        regexp_replace(wording, rf"\A(.*?){_TIME_PATTERN}", "$1"),
        f"{_NAMED_OFFSET}|{zone}",
        "",
    )
    date_text = btrim(regexp_replace(remainder, " +", " "), lit(" .:-"))
    date_pattern = "|".join(pattern for pattern, _ in _DATE_FORMATS)
    ymd_replacement = times.build_regex_replacement(_DATE_FORMATS, "ymd")
    return split(
        regexp_replace(date_text, rf"\A(?:(?:{date_pattern})\z|.*)", ymd_replacement),
        ",",
    )


def _resolve_offset_seconds(
    wording: Column,
    clock: Column,
    zone: str,
    zone_minutes: Mapping[int, tuple[str, ...]],
) -> Column:
    sign, hours, minutes = (
        when(clock[4] != "", clock[3 + group]).otherwise(
            regexp_extract(wording, _NAMED_OFFSET, group)
        )
        for group in (1, 2, 3)
    )
    minutes = times.parse_int_or_default(hours, 0) * 60 + times.parse_int_or_default(
        minutes, 0
    )
    named_zone_minutes = map_by_alias(
        regexp_extract(wording, zone, 0), zone_minutes, default=0
    )
    return 60 * when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(
        named_zone_minutes
    )


def _resolve_epoch_day(date: Column, received: Column) -> Column:
    parsed_year = times.parse_int_or_default(date[0], None)
    received_year = F.year(received)
    month = coalesce(times.parse_month(date[1]), lit(1))
    day = times.parse_int_or_default(date[2], 1)
    # Allow one day of tolerance, as the meter's local date may be ahead of the UTC date the record was received.
    cutoff_date = date_add(received, 1)
    is_after_cutoff = month * 100 + day > F.month(cutoff_date) * 100 + F.day(
        cutoff_date
    )
    latest_year = F.year(cutoff_date) - is_after_cutoff.cast("int")
    year = (
        when(length(date[0]) == 4, parsed_year)
        .when(
            date[0] != "",
            received_year + pmod(parsed_year - received_year + 50, lit(100)) - 50,
        )
        .when((month == 2) & (day == 29), 4 * floor(latest_year / 4).cast("int"))
        .when(date[1] != "", latest_year)
    )
    return times.epoch_day(year, month, day)


def _parse_epoch_seconds(
    wording: Column, day: Column, clock: Column, zone_seconds: Column
) -> Column:
    hour, minute, second = (
        times.parse_int_or_default(clock[index], 0) for index in range(3)
    )
    time_of_day = when(
        hour < 24, times.to_24_hour(hour, clock[3]) * 3600 + minute * 60 + second
    )
    is_unix_time = wording.rlike(r"\A1\d{9}(?:\d{3}|\.\d+)?\z")
    epoch_seconds = day * times.SECONDS_PER_DAY + time_of_day - zone_seconds
    return when(is_unix_time, substring(wording, 1, 10).cast("bigint")).otherwise(
        epoch_seconds
    )


def _get_assumed_date_parts(date: Column, parsed: Column) -> Column:
    year, month, day = (date[index] for index in range(3))
    missing_parts = {
        "century": length(year) == 2,
        "year": year == "",
        "month": month == "",
        "day": day == "",
    }
    part_names = concat_ws(
        ",", *(when(is_missing, name) for name, is_missing in missing_parts.items())
    )
    return when(
        parsed.isNotNull() & (array_join(date, "") != "") & (part_names != ""),
        part_names,
    )
