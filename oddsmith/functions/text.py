"""Parsers for dirty text fields. Malformed input returns null instead of failing the job."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Noise that order ingestion leaves around codes, listed in removal order.
NOISE_TOKENS = (" ", "%", "/t", "$", "@", ";")
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
LONG_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}\z"

SECONDS_PER_DAY = 86_400


def strip_tokens(text: Column, tokens: Iterable[str] = NOISE_TOKENS) -> Column:
    """Remove every occurrence of each token, one pass per token."""
    for token in tokens:
        text = F.replace(text, F.lit(token))
    return text


def parse_integer(text: Column, dtype: str = "int") -> Column:
    """Parse ASCII digits with an optional sign as ``dtype``, returning null on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_decimal(text: Column) -> Column:
    """Parse a number with optional sign, fraction and exponent as a double. 'NaN' and '1,5' return null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_percent(text: Column) -> Column:
    """Parse a percentage, e.g. '45.3%' as 45.3."""
    return parse_decimal(F.trim(F.replace(text, F.lit("%"))))


def parse_date(text: Column) -> Column:
    """The day of '2021-6-27' or '2015/01/16 01:16:00'."""
    date_str = F.translate(F.substring_index(text, " ", 1), "/", "-")
    return F.when(
        date_str.rlike(r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
        date_str.try_cast("date"),
    )


def parse_month(text: Column) -> Column:
    """Parse a string such as 'Mar-2019' (case-insensitive) as the first day of that month."""
    month = F.find_in_set(
        F.lower(F.substring(text, 1, 3)), F.lit(",".join(MONTH_NAMES))
    )
    year = F.substring(text, 5, 4).try_cast("int")
    is_valid = text.rlike(rf"(?i)^(?:{'|'.join(MONTH_NAMES)})-(?!0000)[0-9]{{4}}\z")
    return F.when(is_valid, F.make_date(year, month, F.lit(1)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def split_on_blanks(line: Column) -> Column:
    """Split a line into fields delimited by one or more spaces or tabs."""
    return F.array_remove(F.split(line, r"[ \t]+"), "")


def split_on_commas(line: Column) -> Column:
    """Split a CSV line into unquoted field values.

    Inside a double-quoted field, commas are literal and a doubled quote is an escaped quote. Unlike
    ``from_csv``, this preserves the actual field count, which is used to detect malformed records.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(r'((?:"[^"]*+")++|[^,]*+),')
    )

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
