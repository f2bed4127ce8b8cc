"""Test the URL rule trie against a linear scan of all rules. All URLs are synthetic."""

import pytest

from oddsmith.llm.url_filter import RULE_SCHEMA, RuleTrie, apply_url_rules
from tests.helpers import collect_sorted_rows

RULES = [
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("example.net", "/en/priv", "block"),
    ("example.org", None, "allow"),
    ("example.org", "", "block"),
    ("example.org", "", "block"),
    (None, "/", "block"),
    ("com", "/", None),
]
CASES = {
    "http://A.Example.net/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en/private/a#b": (
        "example.net",
        "/en/private/a",
        "example.net/en/priv",
        "block",
    ),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
    "http://É.internet/": ("É.internet", "/", None, "allow"),
    "ftp://me@a.net.:21/": ("me@a.net.:21", "/", None, "allow"),
    "https://example.org": ("example.org", "", "example.org", "block"),
    "https://example.com/"
    + "a/" * 50_000: ("example.com", "/" + "a/" * 50_000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture
def pages(table):
    return table(
        "page_id bigint, url string, host int, match int",
        [(*case, 0, 0) for case in enumerate(CASES)],
    )


def test_trie_lookup_matches_linear_scan(writer):
    def make_host_and_path(max_path_length):
        host = ".".join(
            writer.random.choices(["a", "b", "ab"], k=writer.random.randint(1, 3))
        )
        return host, "".join(
            writer.random.choices("/ab", k=writer.random.randint(0, max_path_length))
        )

    rules = [
        (*make_host_and_path(4), writer.random.choice(["allow", "block"]))
        for _ in range(300)
    ]
    trie = RuleTrie(rules)
    for host, path in (make_host_and_path(6) for _ in range(3_000)):
        matches = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        assert trie.longest_match(host, path) == max(matches, default=None)


@pytest.mark.parametrize("max_trie_bytes", [2**20, 1_200])
def test_urls_get_expected_verdicts_in_single_or_multiple_passes(
    table, pages, max_trie_bytes
):
    result_df = apply_url_rules(
        pages, table(RULE_SCHEMA, RULES), max_trie_bytes=max_trie_bytes
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(CASES.values())


def test_bare_hosts_strips_userinfo_and_port(table, pages):
    result_df = apply_url_rules(
        pages.filter("url LIKE 'ftp%'"), table(RULE_SCHEMA, RULES), bare_hosts=True
    )
    assert collect_sorted_rows(result_df, "host", "verdict") == [("a.net", "block")]


def test_handles_empty_rules_empty_input_and_duplicate_pages(table, pages):
    duplicated_pages = pages.union(pages).selectExpr("NULL AS page_id", "url")
    result_df = apply_url_rules(
        duplicated_pages, table(RULE_SCHEMA, []), default="block"
    )
    assert collect_sorted_rows(result_df, "verdict") == [("block",)] * 2 * len(CASES)
    assert apply_url_rules(pages.limit(0), table(RULE_SCHEMA, RULES)).isEmpty()


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        RuleTrie([("net", "/", "maybe")])
