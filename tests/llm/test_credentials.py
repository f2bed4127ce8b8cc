"""Tests for credential detection and linking. All keys, passwords and hosts are fake."""

from oddsmith.llm.credentials import (
    ENDPOINT,
    IDENTIFIER,
    SECRET,
    Detector,
    find_credentials,
)
from tests.helpers import collect_sorted_rows

ACCESS = "AKIA" + "MADEUP0123456789"
OPAQUE = "q7Zr2/madeUp+Value9xT4kLw8NbV3cYh6JdF1sG"
CASES = {
    f"{ACCESS}\n{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"{ACCESS}\n \n{OPAQUE}": [("access", ACCESS)],
    f"{ACCESS}\n[other]\n{OPAQUE}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 300}{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"{ACCESS}{' ' * 301}{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"see https://example.com/ for {OPAQUE}": [],
    "😀 db://sam:p%40ss@db.example.com:5432/x": [
        ("url_user", "sam"),
        ("url_password", "p%40ss"),
        ("url_host", "db.example.com:5432"),
    ],
    "Server=192.0.2.1;Uid=sam;Pwd=x!y?;": [
        ("host", "192.0.2.1"),
        ("account", "sam"),
        ("loose_assign", "x!y?"),
    ],
    "user=sam host=example.com": [],
    "the key: patience": [],
    f"API_KEY' : \"{'ab12' * 6}\"": [("assign", "ab12" * 6), ("hex", "ab12" * 6)],
    "token=token:abcdefgh paſſword=abcdefgh AKIASHORT " + "a" * 23: [],
}


def find_nearest_match(match, candidates):
    return min(
        candidates,
        key=lambda candidate: max(candidate[1] - match[2], match[1] - candidate[2]),
    )


def test_detects_expected_credentials_in_known_cases(corpus):
    texts = list(CASES)
    actual = {text: [] for text in CASES}
    for doc_id, start, kind, end in collect_sorted_rows(
        find_credentials(corpus(texts)), "doc_id", "start", "kind", "end"
    ):
        actual[texts[doc_id]].append((kind, texts[doc_id][start:end]))
    assert actual == CASES


def test_links_matches_in_same_scope_regardless_of_distance(corpus):
    filler = "\n# " + "note " * 2_000 + "\n"
    token = "madeUp0123456789" * 50
    profile = f"[x]\naws_access_key_id = {ACCESS}\naws_session_token = {token}\naws_secret_access_key = {OPAQUE}"
    cases = {
        profile: ["access", "assign", "loose_assign"],
        f"{OPAQUE}{filler}host=example.com{filler}{ACCESS}": [
            "opaque",
            "host",
            "access",
        ],
        f"user=sam{filler}password=madeUp1": ["account", "assign"],
        f"host=example.com {OPAQUE}{filler}password=madeUp1": ["host", "assign"],
        f"host=example.com{filler}{OPAQUE}": [],
        f"{ACCESS}{filler}[other]\n{OPAQUE}": ["access"],
    }
    texts = list(cases)
    actual = {text: [] for text in cases}
    for doc_id, _, kind in collect_sorted_rows(
        find_credentials(corpus(texts)), "doc_id", "start", "kind"
    ):
        actual[texts[doc_id]].append(kind)
    assert list(actual.values()) == list(cases.values())


def test_interval_join_matches_brute_force_linking(corpus, writer):
    detectors = (
        Detector("s", SECRET, "s+", (IDENTIFIER,)),
        Detector("i", IDENTIFIER, "i+", (SECRET,)),
        Detector("e", ENDPOINT, "e+", (SECRET,)),
    )
    texts = [
        "".join(writer.random.choices(["s", "s" * 30, "i", "e", ".", "....."], k=150))
        for _ in range(20)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for start, end in detectors[0].spans(text):
            nearby = [
                (detector.kind, a)
                for detector in detectors[1:]
                for a, b in detector.spans(text)
                if max(a - end, start - b) <= 6
            ]
            for match in [("s", start), *nearby] if "i" in dict(nearby) else []:
                expected.setdefault((doc_id, *match), start)
        secrets, identifiers, endpoints = (
            [(detector.kind, *span) for span in detector.spans(text)]
            for detector in detectors
        )
        links = [
            (secret, find_nearest_match(secret, identifiers)) for secret in secrets
        ]
        links += [
            (find_nearest_match(other, secrets), other)
            for other in identifiers + endpoints
        ]
        for secret, other in sorted(links):
            for kind, start, _ in (secret, other):
                expected.setdefault((doc_id, kind, start), secret[1])
    actual = collect_sorted_rows(
        find_credentials(corpus(texts), detectors, reach=6),
        "doc_id",
        "kind",
        "start",
        "credential",
    )
    assert actual == sorted(
        (*match, credential) for match, credential in expected.items()
    )


def test_handles_edge_cases_and_empty_input(odd_docs):
    docs_with_key = odd_docs.selectExpr(
        "* EXCEPT (text)", f"concat(text, ' {ACCESS}') AS text"
    )
    expected = [(doc_id, None) for doc_id in (None, 2, 3, 5, 6, 7, 8, 8)]
    assert (
        collect_sorted_rows(find_credentials(docs_with_key), "doc_id", "credential")
        == expected
    )
    assert find_credentials(odd_docs.limit(0)).isEmpty()


def test_links_matches_only_within_a_document_when_ids_are_duplicated(table):
    split_credential_rows = [
        (doc_id, text) for doc_id in (1, None) for text in (ACCESS, " " * 30 + OPAQUE)
    ]
    docs = table(
        "doc_id bigint, text string",
        [*split_credential_rows, *[(None, f" {ACCESS} {OPAQUE}")] * 3],
    )
    actual = collect_sorted_rows(
        find_credentials(docs), "doc_id", "kind", "start", "credential"
    )
    linked = [(None, "access", 1, 22), (None, "opaque", 22, 22)]
    assert actual == [(None, "access", 0, None), *linked, (1, "access", 0, None)]
