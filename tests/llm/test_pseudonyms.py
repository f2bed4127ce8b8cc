"""Test pseudonymization, including reversing it outside Spark. All numbers, addresses and keys are synthetic."""

import hashlib
import re
from datetime import date, datetime, timedelta

import pytest
import regex
from pyspark.sql import functions as F

from oddsmith.llm.pseudonyms import (
    AFTER,
    BEFORE,
    PII_FORMATS,
    FEISTEL_ROUNDS,
    feistel_permute,
    permute_date,
    pseudonymize,
    pseudonymize_text,
)
from tests.helpers import physical_plan, collect_sorted_rows

IBANS = [
    "ES91 2100 0418 4502 0005 1332",
    "BE68 5390 0754 7034",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
]
VALID_IDENTIFIERS = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32", *IBANS],
    "phone": ["+1 (017) 555-0123", "017-555-0123", "+10175550123", "+49 30 5550123"],
    "social_security": ["078-05-1120", "899-99-9999"],
    "ip_address": ["192.0.2.17", "203.000.113.255"],
    "email": [
        "Jo.Doé7@mail.example.com",
        "jo.doé7@MAIL.example.com",
        "иван@почта.рф",
        "Иван.Петров@example.com",
    ],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "February 29, 2020",
        "29 Feb 2020",
        "1900-01-01",
        "2099-12-31",
    ],
}
INVALID_IDENTIFIERS = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-12-3456",
        "000-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
    ),
    *(
        "2021-02-29",
        "Mayor 5, 2020",
        "0.4111111111111111",
        "x4111111111111111",
        "version 4.0.",
        "12345",
        "a@b",
    ),
]


def extract_digits(text):
    return [int(digit) for digit in re.findall(r"\d", text)]


@pytest.fixture(scope="module")
def rewrite(corpus):
    def run(texts, key="test key"):
        result_df = (
            corpus(texts)
            .select("doc_id", pseudonymize_text(F.col("text"), key).alias("own"))
            .select("doc_id", "own.*")
        )
        return [row[1:] for row in collect_sorted_rows(result_df)]

    return run


@pytest.fixture(scope="module")
def pseudonyms(rewrite):
    cases = [
        (kind, value) for kind, values in VALID_IDENTIFIERS.items() for value in values
    ]
    results = rewrite([value for _, value in cases])
    assert [replaced for _, replaced in results] == [[kind] for kind, _ in cases]
    return {value: text for (_, value), (text, _) in zip(cases, results)}


def test_feistel_network_permutes_mixed_radix_domain(spark):
    values = F.expr("array(id % 7 + 3, id div 7 % 10 + 3, id div 70 + 3)")
    permuted = feistel_permute(
        values, lambda _, position: (3, F.lit([7, 10, 4])[position]), F.lit("secret")
    )
    before, after = zip(*spark.range(280).select(values, permuted).collect())
    assert (
        sorted(before) == sorted(after)
        and sum(old == new for old, new in zip(before, after)) < 6
    )


def test_card_pseudonym_is_reversible_with_key(pseudonyms):
    secret = f"pseudonym-key-{hashlib.sha256(b'test key').hexdigest()},card"
    state = extract_digits(pseudonyms["4111111111111111"])[:-1]
    for round_no in range(FEISTEL_ROUNDS, 0, -1):
        seed = [secret, round_no, len(state), *state[1 - round_no % 2 :: 2]]
        for position in range(round_no % 2, len(state), 2):
            shift = hashlib.sha256(
                ",".join(map(str, [*seed, position])).encode()
            ).hexdigest()[:15]
            state[position] = (state[position] - int(shift, 16)) % 10
    assert state == extract_digits("411111111111111")


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(
    pseudonyms, rewrite
):
    def get_format(text):
        return [
            (
                "9"
                if char.isdigit()
                else (char.isupper(), char.isascii()) if char.isalpha() else char
            )
            for char in text
        ]

    assert all(
        old != new and (get_format(old) == get_format(new) or "Feb" in old)
        for old, new in pseudonyms.items()
    )
    assert all(len(replaced) == 1 for _, replaced in rewrite(list(pseudonyms.values())))
    for card in VALID_IDENTIFIERS["card"]:
        assert (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(extract_digits(pseudonyms[card])[::-1])
            )
            % 10
            == 0
        )
    iban = pseudonyms[VALID_IDENTIFIERS["iban"][0]]
    assert (
        iban[:2] == "GB"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def test_equal_values_get_consistent_pseudonyms_across_formats(pseudonyms):
    for kind, num_variants in (("card", 3), ("iban", 2), ("phone", 3), ("email", 2)):
        assert (
            len(
                {
                    re.sub(r"\W", "", pseudonyms[value]).lower()[-10:]
                    for value in VALID_IDENTIFIERS[kind][:num_variants]
                }
            )
            == 1
        )
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %b %Y")
    (day,) = {
        datetime.strptime(pseudonyms[value], fmt).date()
        for value, fmt in zip(VALID_IDENTIFIERS["date"], date_formats)
    }
    assert date(1900, 1, 1) <= day <= date(2099, 12, 31)


def test_adjacent_values_are_replaced_separately_and_other_text_is_unchanged(
    pseudonyms, rewrite
):
    values = [
        "4111111111111111",
        "192.0.2.17",
        "+1 (017) 555-0123",
        "+49 30 5550123",
        "2020-02-29",
        VALID_IDENTIFIERS["email"][0],
    ]
    pairs = [(first, second) for first in values for second in values]
    texts = [f"😀 See {first} {second}.\n" for first, second in pairs] + [
        "at 2020-02-29T10:00",
        *INVALID_IDENTIFIERS,
    ]
    expected = [
        f"😀 See {pseudonyms[first]} {pseudonyms[second]}.\n" for first, second in pairs
    ]
    assert [text for text, _ in rewrite(texts)] == [
        *expected,
        f"at {pseudonyms['2020-02-29']}T10:00",
        *INVALID_IDENTIFIERS,
    ]
    assert rewrite(values[:1], "another key")[0][0] != pseudonyms[values[0]]


def test_adjacent_tokens_do_not_prevent_card_or_iban_detection(pseudonyms, rewrite):
    cases = [
        ("paid in 2024 {}", VALID_IDENTIFIERS["card"][1]),
        ("{} 100 EUR", IBANS[0]),
        ("{} SEPA", IBANS[1]),
        ("{}", IBANS[2]),
    ]
    rewritten = rewrite([context.format(value) for context, value in cases])
    assert [text for text, _ in rewritten] == [
        context.format(pseudonyms[value]) for context, value in cases
    ]


def is_valid_identifier(kind, value):
    normalized = re.sub(r"\W", "", value)
    if kind == "card":
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )
    if kind == "iban":
        return (
            int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
            % 97
            == 1
        )
    if kind == "ip_address":
        return max(map(int, value.split("."))) < 256
    return value not in INVALID_IDENTIFIERS


def reference_scan(text):
    """Scan left to right and return the unmatched text segments and the (kind, value) matches between them."""
    patterns = [
        (kind, f"{BEFORE}(?:{pattern}){AFTER}")
        for kind, pii_format in PII_FORMATS.items()
        for pattern in pii_format.shapes
    ]
    gaps, values, pos = [""], [], 0
    while pos < len(text):
        matches = (
            (kind, regex.match(pattern, text, pos=pos)) for kind, pattern in patterns
        )
        if identifier := next(
            (
                (kind, match[0])
                for kind, match in matches
                if match and is_valid_identifier(kind, match[0])
            ),
            None,
        ):
            gaps, values, pos = (
                [*gaps, ""],
                [*values, identifier],
                pos + len(identifier[1]),
            )
        else:
            gaps[-1], pos = gaps[-1] + text[pos], pos + 1
    return gaps, values


def test_replacements_match_reference_scanner_on_random_text(rewrite, writer):
    fragments = [
        *VALID_IDENTIFIERS["card"],
        *VALID_IDENTIFIERS["iban"],
        "017-555-0123",
        "192.0.2.17",
        "2020-02-29",
        "иван@почта.рф",
        *INVALID_IDENTIFIERS,
    ]
    fragments += ["2024", "0012", "7788", "100", "SEPA", "DE89", "paid", "é\n"] * 3
    texts = [" ".join(writer.random.choices(fragments, k=6)) for _ in range(120)]
    scans = [reference_scan(text) for text in texts]
    values = sorted({value for _, matches in scans for _, value in matches})
    replacements = {value: text for value, (text, _) in zip(values, rewrite(values))}
    assert rewrite(texts) == [
        (
            gaps[0]
            + "".join(
                replacements[value] + gap for (_, value), gap in zip(matches, gaps[1:])
            ),
            [kind for kind, _ in matches],
        )
        for gaps, matches in scans
    ]


def test_email_names_are_pseudonymized_in_any_script(rewrite):
    names = ["иван.петров", "γιώργος", "田中", "山田", "محمد", "राहुल", "łukasz"]
    rewritten = [
        text for text, _ in rewrite([f"{name}@example.com" for name in names * 2])
    ]
    assert rewritten[: len(names)] == rewritten[len(names) :] and len(
        set(rewritten)
    ) == len(names)
    assert not any(
        name[:4] in text or "example" in text for name, text in zip(names, rewritten)
    )


def test_all_dates_map_one_to_one_and_day_first_dates_never_collide(spark, rewrite):
    days = spark.range(0, 73_049, 1, 8).selectExpr(
        "date_add(DATE'1900-01-01', int(id)) AS day"
    )
    before, after = (
        days.select("day", permute_date(F.col("day"), F.lit("secret")))
        .toArrow()
        .to_pydict()
        .values()
    )
    assert sorted(after) == before and all(
        (old.day > 12) == (new.day > 12) for old, new in zip(before, after)
    )
    date_strings = [
        f"{date(1970, 1, 1) + timedelta(days=offset):%d/%m/%Y}"
        for offset in range(3_000)
    ]
    assert len({text for text, _ in rewrite(date_strings)}) == len(date_strings)


def test_credentials_are_masked_when_enabled(corpus):
    texts = [
        "password=made-up!",
        f"id AKIA{'X' * 16}, Secret_Access_Key: 'abc/DEF+123'",
        "ab" * 12,
        "a token of love",
    ]
    masked = [
        "password=[secret]!",
        "id [secret], Secret_Access_Key: '[secret]'",
        "[secret]",
        "a token of love",
    ]
    rewritten = pseudonymize(corpus(texts), "test key", mask_credentials=True)
    assert collect_sorted_rows(rewritten, "doc_id", "text") == list(enumerate(masked))


def test_edge_case_rows_pass_through_without_python_udfs_or_shuffle(odd_docs, rewrite):
    rewritten = pseudonymize(odd_docs, "test key")
    assert not re.search("Python|Exchange", physical_plan(rewritten))
    assert (
        collect_sorted_rows(rewritten) == collect_sorted_rows(odd_docs)
        and rewrite([]) == []
    )
    pathological_texts = [
        "1" * 100_000,
        "1." * 50_000,
        "a." * 50_000 + "@",
        "+1 " * 30_000,
    ]
    assert rewrite(pathological_texts) == [(text, []) for text in pathological_texts]
