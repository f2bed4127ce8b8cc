"""Format-preserving pseudonymization of PII (numbers, dates and addresses) using only built-in Spark functions.

Each value is encoded as a short array of integers, each with its own range, and passed through a keyed
Feistel network. This is a permutation: equal values get equal pseudonyms in every document without a lookup
table or shuffle, and distinct values stay distinct. Check digits are recomputed, so a pseudonym is as valid
as the original. Like any random permutation, it has about one fixed point per format.

Every pattern is tried at every possible start position, so a number that fails validation doesn't hide
a valid one that overlaps it.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 10

# Each character is replaced by one from the same alphabet.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_SYMBOLS = "".join(_ALPHABETS)
_SYMBOL_PATTERN = f"[{_SYMBOLS}{_SYMBOLS.upper()}]"
_OTHER_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_SYMBOLS}{_SYMBOLS.upper()}]]"

# Country codes by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY, _DAY_RANGES = "1900-01-01", (17, 4297)
# Each cycle-walking step for a date terminates with probability at least 39%, so this limit suffices in practice.
_MAX_STEPS = 96
# A date's format is the first one in which it round-trips unchanged.
_DATE_FORMATS = (
    *(
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "dd.MM.yyyy",
        "d.M.yyyy",
        "MM/dd/yyyy",
        "M/d/yyyy",
        "dd/MM/yyyy",
        "d/M/yyyy",
    ),
    *("MMMM d, yyyy", "MMMM dd, yyyy", "MMM d, yyyy", "MMM dd, yyyy"),
    *("d MMMM yyyy", "dd MMMM yyyy", "d MMM yyyy", "dd MMM yyyy"),
)

Range = tuple[Column | int, Column | int]


def feistel_permute(
    values: Column, get_range: Callable[[Column, Column], Range], secret: Column
) -> Column:
    """Apply a keyed Feistel permutation to an array of integers.

    ``get_range(value, index)`` returns the lower bound and size of an element's range. The even and odd
    indices form the two halves. In alternating rounds, each half is shifted within its ranges by a SHA-256
    of the secret, the round number and the other half.
    """

    def apply_round(state: Column, round_no: Column) -> Column:
        def shift_value(seed: Column, value: Column, index: Column) -> Column:
            low, size = get_range(value, index)
            shift = F.conv(
                F.sha2(F.concat_ws(",", seed, index), 256).substr(1, 15), 16, 10
            ).cast("bigint")
            return F.when(
                index % 2 == round_no % 2, (value - low + shift) % size + low
            ).otherwise(value)

        other_half = F.filter(state, lambda _, index: index % 2 != round_no % 2).cast(
            "array<string>"
        )
        seed = F.concat_ws(",", secret, round_no, F.size(state), other_half)
        return _let(
            seed,
            lambda round_seed: F.transform(
                state, lambda value, index: shift_value(round_seed, value, index)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)),
        values.cast("array<bigint>"),
        apply_round,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _make_range_lookup(boundaries: Sequence[int]) -> Callable[[Column, Column], Range]:
    """Build a range lookup that keeps each value between the same two ``boundaries``."""

    def get_range(value: Column, _: Column) -> Range:
        low = F.greatest(*(F.when(value >= bound, bound) for bound in boundaries[:-1]))
        return (
            low,
            F.least(*(F.when(value < bound, bound) for bound in boundaries[1:])) - low,
        )

    return get_range


def _to_codes(value: Column) -> Column:
    """Encode a value's letters and digits as indices into ``_SYMBOLS``. A digit maps to its numeric value."""
    symbols = F.regexp_extract_all(value, F.lit(_SYMBOL_PATTERN), 0)
    return F.transform(
        symbols, lambda symbol: F.instr(F.lit(_SYMBOLS), F.lower(symbol)) - 1
    )


def _permute_codes(codes: Column, secret: Column) -> Column:
    return feistel_permute(
        codes,
        _make_range_lookup(
            [*(_SYMBOLS.index(alphabet[0]) for alphabet in _ALPHABETS), len(_SYMBOLS)]
        ),
        secret,
    )


def _restore_format(value: Column, codes: Column) -> Column:
    """Replace a value's letters and digits with the decoded ``codes``, preserving case and all other characters."""

    def decode_char(old_char: Column, code: Column) -> Column:
        new_char = F.substr(F.lit(_SYMBOLS), code.cast("int") + 1, F.lit(1))
        return F.when(old_char == F.lower(old_char), new_char).otherwise(
            F.upper(new_char)
        )

    return _interleave(
        F.split(value, _SYMBOL_PATTERN),
        F.zip_with(
            F.regexp_extract_all(value, F.lit(_SYMBOL_PATTERN), 0), codes, decode_char
        ),
    )


def _interleave(separators: Column, symbols: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators,
            symbols,
            lambda separator, symbol: F.concat_ws("", separator, symbol),
        ),
        "",
    )


def _with_luhn_digit(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda d, index: F.when(index % 2 == 0, doubled[d]).otherwise(d),
    )
    return F.array_append(
        digits,
        F.pmod(-F.aggregate(terms, F.lit(0), lambda total, term: total + term), 10),
    )


def _is_valid_card(value: Column) -> Column:
    return _let(
        _to_codes(value),
        lambda digits: _with_luhn_digit(F.slice(digits, 1, F.size(digits) - 1))
        == digits,
    )


def _pseudonymize_card(value: Column, secret: Column) -> Column:
    payload = _to_codes(F.left(value, F.length(value) - 1))
    return _restore_format(
        value,
        _let(_permute_codes(payload, secret).cast("array<int>"), _with_luhn_digit),
    )


def _with_iban_check_digits(iban: Column, account: Column) -> Column:
    """Return the codes of a full IBAN: the country of ``iban``, recomputed check digits and ``account``."""

    def mod97_step(remainder: Column, code: Column) -> Column:
        return (remainder * F.when(code < 10, 10).otherwise(100) + code) % 97

    def build_iban(account_codes: Column) -> Column:
        checksum = 98 - F.aggregate(
            F.concat(account_codes, country, F.lit([0, 0])), F.lit(0), mod97_step
        )
        return F.concat(
            country, F.array((checksum / 10).cast("int"), checksum % 10), account_codes
        )

    country = _to_codes(iban.substr(1, 2))
    return _let(account.cast("array<int>"), build_iban)


def _is_valid_iban(value: Column) -> Column:
    return _with_iban_check_digits(
        value, _to_codes(F.substr(value, F.lit(5)))
    ) == _to_codes(value)


def _pseudonymize_iban(value: Column, secret: Column) -> Column:
    return _restore_format(
        value,
        _with_iban_check_digits(
            value, _permute_codes(_to_codes(F.substr(value, F.lit(5))), secret)
        ),
    )


def _pseudonymize_phone(value: Column, secret: Column) -> Column:
    """Pseudonymize all but the dialling prefix, so a number gets the same pseudonym with or without +1."""

    def permute_digits(digits: Column) -> Column:
        intl_prefix_len = F.when(value.rlike(r"^\+[17]"), 1).otherwise(2)
        prefix_len = F.when(value.startswith("+"), intl_prefix_len).otherwise(
            F.size(digits) - 10
        )
        return F.concat(
            F.slice(digits, 1, prefix_len),
            _permute_codes(F.slice(digits, prefix_len + 1, F.size(digits)), secret),
        )

    return _restore_format(value, _let(_to_codes(value), permute_digits))


def _pseudonymize_email(value: Column, secret: Column) -> Column:
    """Pseudonymize all but the top-level domain, since a domain can also identify a person.

    Letters outside the supported alphabets become Latin letters. The originals are mixed into the secret,
    so they still distinguish addresses.
    """
    name = F.regexp_replace(value, r"\.[^.]+$", "")
    tld = F.substring_index(value, ".", -1)
    other_letters = F.transform(
        F.regexp_extract_all(name, F.lit(_OTHER_LETTER_PATTERN), 0),
        lambda letter: F.lower(letter),
    )

    def permute_name(inputs: Column) -> Column:
        return _restore_format(
            inputs["name"], _permute_codes(_to_codes(inputs["name"]), inputs["secret"])
        )

    masked = F.regexp_replace(name, _OTHER_LETTER_PATTERN, "x").alias("name")
    return F.concat_ws(
        ".",
        _let(
            F.struct(masked, F.concat_ws(",", secret, other_letters).alias("secret")),
            permute_name,
        ),
        tld,
    )


def _is_valid_ip_address(value: Column) -> Column:
    return F.array_max(F.split(value, r"\.").cast("array<int>")) < 256


def _pseudonymize_ip_address(value: Column, secret: Column) -> Column:
    octets = F.split(value, r"\.")
    permuted = feistel_permute(octets, _make_range_lookup([0, 10, 100, 256]), secret)
    padded = F.zip_with(
        octets,
        permuted,
        lambda old, new: F.lpad(new.cast("string"), F.length(old), "0"),
    )
    return F.array_join(padded, ".")


def _pseudonymize_ssn(value: Column, secret: Column) -> Column:
    """Pseudonymize an SSN, keeping the area between 1 and 899 (excluding 666) and every part nonzero."""
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        )

    dense_parts = F.array(area - (area > 666).cast("int"), group, serial)
    return _let(
        feistel_permute(
            dense_parts, lambda _, index: (1, F.lit([898, 99, 9999])[index]), secret
        ),
        format_ssn,
    )


def permute_date(day: Column, secret: Column) -> Column:
    """Permute dates from 1900 to 2099, preserving whether the day of the month is at most 12.

    Only those dates parse both day-first and month-first, so the two interpretations never share a pseudonym.
    Uses cycle walking (Black and Rogaway, 2002): the network is reapplied until it yields a date of the same class.
    """
    first_day, (_, base) = F.lit(_FIRST_DAY).cast("date"), _DAY_RANGES

    def cycle_walk_step(current_day: Column, step: Column) -> Column:
        day_offset = F.datediff(current_day, first_day)
        halves = F.array(F.floor(day_offset / base), day_offset % base)
        permuted = feistel_permute(
            halves, lambda _, index: (0, F.lit([*_DAY_RANGES])[index]), secret
        )
        next_day = F.date_add(
            first_day,
            _let(permuted, lambda parts: parts[0] * base + parts[1]).cast("int"),
        )
        return F.when(
            (step > 1) & ((F.day(current_day) > 12) == (F.day(day) > 12)), current_day
        ).otherwise(next_day)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_STEPS)), day, cycle_walk_step)


def _detect_date_format(value: Column) -> Column:
    def round_trips(fmt: Column) -> Column:
        return (
            F.call_function("date_format", F.try_to_timestamp(value, fmt), fmt) == value
        )

    def keep_first_match(matched_fmt: Column, fmt: Column) -> Column:
        return F.coalesce(matched_fmt, F.when(round_trips(fmt), fmt))

    return F.aggregate(
        F.lit([*_DATE_FORMATS]), F.lit(None).cast("string"), keep_first_match
    )


def _pseudonymize_date(value: Column, secret: Column) -> Column:
    def permute_and_format(fmt: Column) -> Column:
        new_day = _let(
            F.try_to_timestamp(value, fmt).cast("date"),
            lambda day: permute_date(day, secret),
        )
        return F.call_function("date_format", new_day, fmt)

    return _let(_detect_date_format(value), permute_and_format)


class PiiFormat(NamedTuple):
    """A kind of PII: its regex patterns (``shapes``) in priority order, pseudonym function and validator."""

    shapes: Sequence[str]
    pseudonym: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
PII_FORMATS = {
    "email": PiiFormat(
        [
            r"[\p{L}\d_][\p{L}\p{M}\d._%+-]{0,63}+@(?:[\p{L}\p{M}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
        ],
        _pseudonymize_email,
    ),
    "iban": PiiFormat(
        [
            rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        ],
        _pseudonymize_iban,
        _is_valid_iban,
    ),
    "card": PiiFormat(
        [
            r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
            r"[46]\d{3}(?: \d{4}){3} \d{3}",
        ],
        _pseudonymize_card,
        _is_valid_card,
    ),
    "phone": PiiFormat(
        [
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}(?![/-]\d)"
        ],
        _pseudonymize_phone,
    ),
    "social_security": PiiFormat(
        [r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"], _pseudonymize_ssn
    ),
    "ip_address": PiiFormat(
        [r"\d{1,3}(?:\.\d{1,3}){3}"], _pseudonymize_ip_address, _is_valid_ip_address
    ),
    "date": PiiFormat(
        [
            rf"{_YEAR}[-/]\d\d[-/]\d\d|(?:\d\d?[./]\d\d?[./]|{_MONTH} \d\d?, |\d\d? {_MONTH} ){_YEAR}"
        ],
        _pseudonymize_date,
        lambda value: _detect_date_format(value).isNotNull(),
    ),
}
# A match must not be part of a longer word or a decimal number, but may be followed by a time of day.
BEFORE = r"(?<![A-Za-z\d])(?<!\d\.)"
AFTER = r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"
# From the start of a match, this covers the longest value with spaces, the longest without, and the context AFTER needs.
_LOOKAHEAD_PATTERN = r"(?s:.{0,72})\S{0,540}"

# Matches passwords and keys preceded by their name (capture group 1), access key ids, and long hexadecimal tokens.
_CREDENTIAL_PATTERN = (
    r"""((?i:password|passwd|secret|token|(?:api|access|secret|private)_?key)["']? *[:=] *["']?)[A-Za-z0-9+/_.=-]{6,}"""
    r"|AKIA[A-Z0-9]{16,}|[0-9a-f]{24,}"
)
CREDENTIAL_MASK = "[secret]"


def pseudonymize_text(
    text: Column, key: str, kinds: Sequence[str] = tuple(PII_FORMATS)
) -> Column:
    """Pseudonymize the given ``kinds`` of PII, returning a struct of the new ``text`` and the kinds ``replaced`` in order.

    Values that fail validation (Luhn, mod 97, numeric ranges, calendar dates) are left unchanged. When valid
    matches overlap, the first is replaced. Separators and case are preserved and don't affect the pseudonym,
    and a date gets the same pseudonym in every format. Dates with slashes are parsed month-first where
    possible. Null text stays null, with nothing replaced.

    The query plan contains a digest of ``key`` that is as sensitive as the key itself. Set
    ``spark.sql.redaction.string.regex`` to ``pseudonym-key-\\w+`` to redact it from printed plans.
    """
    secret = f"pseudonym-key-{hashlib.sha256(key.encode()).hexdigest()}"
    start_pattern = f"{BEFORE}(?=(?:{'|'.join(pattern for kind in kinds for pattern in PII_FORMATS[kind].shapes)}){AFTER})"
    # Prepend a space so that the first segment never starts with a match, while every later one may.
    padded = F.concat(F.lit(" "), text)

    def rewrite_segment(segment: Column) -> Column:
        value = segment["value"]
        kind = segment["kind"]
        covered = segment["covered"]
        by_kind = (
            F.when(
                kind == name,
                PII_FORMATS[name].pseudonym(value, F.lit(f"{secret},{name}")),
            )
            for name in kinds
        )
        return F.concat_ws(
            "",
            F.coalesce(*by_kind),
            F.substr(segment["piece"], F.coalesce(F.length(value), covered) + 1),
        )

    def build_result(segments: Column) -> Column:
        new_text = F.substr(
            F.array_join(F.transform(segments, rewrite_segment), ""), F.lit(2)
        )
        return F.struct(
            new_text.alias("text"),
            F.filter(segments["kind"], lambda kind: kind.isNotNull()).alias("replaced"),
        )

    lookaheads = F.array_prepend(
        F.regexp_extract_all(
            padded, F.lit(f"{start_pattern}(?=({_LOOKAHEAD_PATTERN}))"), 1
        ),
        "",
    )
    matches = F.transform(
        lookaheads,
        lambda lookahead: F.coalesce(
            *(_match_leading_value(lookahead, kind) for kind in kinds)
        ),
    )
    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("replaced")
    )
    return F.when(
        text.rlike(r"[\d@]"),
        _let(_resolve_overlaps(F.split(padded, start_pattern), matches), build_result),
    ).otherwise(unchanged)


def _match_leading_value(lookahead: Column, kind: str) -> Column:
    """Return a struct of ``kind`` and the valid ``value`` at the start of ``lookahead``, or null if there is none."""
    patterns, _, is_valid = PII_FORMATS[kind]
    matches = F.array(
        *(
            F.regexp_extract(lookahead, f"^(?:{pattern}){AFTER}", 0)
            for pattern in patterns
        )
    )
    valid_matches = F.filter(
        matches, lambda value: F.when(value != "", is_valid(value))
    )
    return F.get(
        F.transform(
            valid_matches,
            lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")),
        ),
        0,
    )


def _resolve_overlaps(segments: Column, matches: Column) -> Column:
    """Discard matches that overlap an earlier one.

    Returns one struct per segment: its text (``piece``), the number of characters ``covered`` by an earlier
    match and, if that is zero, the ``kind`` and ``value`` of its own match.
    """

    def advance(state: Column, pair: Column) -> Column:
        match_end = F.when(state["covered"] > 0, state["covered"]).otherwise(
            F.length(pair["found"]["value"])
        )
        overlap = F.greatest(match_end - F.length(pair["piece"]), F.lit(0))
        return F.struct(
            overlap.alias("covered"),
            F.concat_ws(",", state["so_far"], overlap).alias("so_far"),
        )

    def resolve_segment(pair: Column, covered: Column) -> Column:
        accepted_match = F.when(covered == 0, pair["found"])
        fields = {
            "piece": pair["piece"],
            "covered": covered,
            "kind": accepted_match["kind"],
            "value": accepted_match["value"],
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def scan(pairs: Column) -> Column:
        # Accumulate the overlap lengths in a string, which is much cheaper to append to than an array.
        final_state = F.aggregate(
            pairs,
            F.struct(F.lit(0).alias("covered"), F.lit("0").alias("so_far")),
            advance,
        )
        return F.zip_with(
            pairs,
            F.slice(
                F.split(final_state["so_far"], ",").cast("array<int>"), 1, F.size(pairs)
            ),
            resolve_segment,
        )

    return _let(
        F.zip_with(
            segments,
            matches,
            lambda segment, match: F.struct(
                segment.alias("piece"), match.alias("found")
            ),
        ),
        scan,
    )


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Sequence[str] = tuple(PII_FORMATS),
    mask_credentials: bool = False,
) -> DataFrame:
    """Pseudonymize the ``text`` column with ``pseudonymize_text``, keeping all rows and columns.

    Rows are processed independently, so duplicates are preserved, empty input yields empty output, and other
    columns may have any names. With ``mask_credentials``, passwords, keys and tokens are first replaced with
    :data:`CREDENTIAL_MASK`, since they should not be recoverable even with the key.
    """
    text = (
        F.regexp_replace("text", _CREDENTIAL_PATTERN, f"$1{CREDENTIAL_MASK}")
        if mask_credentials
        else F.col("text")
    )
    return docs.withColumn(
        "text",
        _let(text, lambda text_col: pseudonymize_text(text_col, key, kinds))["text"],
    )
