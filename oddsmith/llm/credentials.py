"""Detect credentials in text, including those whose components look harmless in isolation.

Detectors emit candidates in three roles: identifier, secret and endpoint. An interval join links each
secret to nearby identifiers and endpoints in the same scope (a paragraph or a config file section).
Weak candidates are reported only when linked, so each one is also linked to its nearest partner in
the scope, regardless of distance.
"""

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from oddsmith.llm.tables import store, text_hash
from oddsmith.llm.words import block_slices
from oddsmith.session import ship_package

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_NAME_PATTERN = r"[\w.@+-]+"


@dataclass(frozen=True)
class Detector:
    """Regex detector that extracts the leftmost non-overlapping matches of ``pattern``, or their last group if any.

    The pattern must be valid in both ``re`` and RE2. A detector is weak if it requires a linked candidate
    with one of the roles in ``needs``, and strong if ``needs`` is empty. If ``random`` is set, the value
    must also look randomly generated.
    """

    kind: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    min_length: int = 1
    random: bool = False

    def matches(self, text: str) -> Iterator[re.Match]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= self.min_length and (
                not self.random or _looks_generated(value)
            ):
                yield match

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        return (match.span(match.re.groups) for match in self.matches(text))


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{name_pattern})["']? *[:=] *["']?({value_pattern})"""


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        min_length=6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s:/@]{0,128}:([^\s/@]{1,256})@",
        (IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "url_user", IDENTIFIER, r"://([^\s:/@]{1,128}):[^\s/@]{1,256}@", (SECRET,)
    ),
    Detector(
        "url_host", ENDPOINT, r"://(?:[^\s/@]{1,400}@)?([\w.-]*\w(?::\d+)?)", (SECRET,)
    ),
    Detector(
        "host",
        ENDPOINT,
        _assignment_pattern(r"(?:\b|_)(?:host|hostname|server)", r"[\w.-]*\w(?::\d+)?"),
        (SECRET,),
    ),
    Detector(
        "ip_address", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b", (SECRET,)
    ),
    Detector("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b", (SECRET,)),
    Detector(
        "account",
        IDENTIFIER,
        _assignment_pattern(
            r"(?:\b|_)(?:login|uid|(?:user|account)(?:_?name)?|(?:user|client|account|app|key)_?s?id)",
            _NAME_PATTERN,
        ),
        (SECRET,),
    ),
    Detector(
        "loose_assign",
        SECRET,
        _assignment_pattern(
            r"(?:\b|_)(?:password|passphrase|pass|pwd|pin|key|auth)",
            r"""[^\s"',;]{4,}""",
        ),
        (IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "opaque", SECRET, "[A-Za-z0-9+/_~-]{24,}={0,2}", (IDENTIFIER,), random=True
    ),
)

# A scope ends at a blank line or before a header such as [section].
_SCOPE_END = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]{1,80}\][ \t\r]*\n)")
_CANDIDATE_SCHEMA = (
    "doc_id bigint, text_hash bigint, scope int, "
    "kind string, role string, needs array<string>, start bigint, end bigint, match_start bigint"
)
_SPAN_COLUMNS = ("kind", "role", "start", "end", "match_start")
_SCOPE_EXPR = "struct(doc_id, text_hash, scope) AS scope"


def find_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 300
) -> DataFrame:
    """Return one row per reported span: ``doc_id``, ``text_hash``, ``kind``, ``role``, ``start``, ``end``, ``credential``.

    A span covers only the value. ``match_start`` is the start of the full regex match, which may include
    a prefix such as the name the value is assigned to.

    Offsets are zero-based code points with an exclusive end. Strong candidates are always reported. A weak
    secret is reported if its scope contains a required role, and any other weak candidate if its scope
    contains a reported secret. This applies at any distance, but overlapping candidates cannot be partners.
    A weak candidate that is fully covered by candidates from earlier detectors is skipped.

    ``credential`` is the start offset of the first secret a candidate is linked to (its own offset for a
    linked secret), or null for an unlinked candidate. Links within ``reach`` code points take precedence,
    falling back to the links from weak candidates to their nearest partners.

    Null texts, empty texts and empty input produce no spans. Texts with null or duplicate ids are still
    scanned, and duplicate rows are reported once. The interval join is binned by ``reach`` code points, so
    its cost stays linear in the number of candidates even when a single text contains many. Extra columns
    may have any name.
    """
    candidates = store(_find_candidates(docs, detectors).distinct())

    def explode_to_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        bins_expr = f"sequence((start - {margin}) div {reach + 1}, (end + {margin}) div {reach + 1})"
        return df.selectExpr(
            _SCOPE_EXPR, f"struct(*) AS {alias}", f"explode({bins_expr}) AS stretch"
        )

    secrets = explode_to_bins(
        candidates.where(F.col("role") == SECRET), "secret", reach
    )
    non_secrets = explode_to_bins(candidates.where(F.col("role") != SECRET), "other", 0)
    distance = F.expr("greatest(other.start - secret.end, secret.start - other.end)")
    links = secrets.join(non_secrets, ["scope", "stretch"]).where(
        distance.between(0, reach)
    )
    credentials = links.groupBy("secret").agg(F.collect_set("other").alias("others"))
    confirmed = credentials.where(
        "size(secret.needs) = 0 OR arrays_overlap(secret.needs, others.role)"
    )
    linked = confirmed.selectExpr(
        "inline(array_append(others, secret))", "secret.start AS credential"
    )
    reported = linked.unionByName(
        candidates.where("size(needs) = 0"), allowMissingColumns=True
    )
    reported = reported.unionByName(
        _link_weak_candidates(candidates), allowMissingColumns=True
    )
    credential = F.coalesce(F.min("credential"), F.min("fallback")).alias("credential")
    return reported.groupBy("doc_id", "text_hash", *_SPAN_COLUMNS).agg(credential)


def _link_weak_candidates(candidates: DataFrame) -> DataFrame:
    """Link each weak candidate to its nearest partner and return both, with the secret's start as ``fallback``."""
    is_secret = F.col("role") == SECRET
    is_weak = F.size("needs") > 0
    secret_links = _find_nearest_partners(
        candidates.where(is_secret & is_weak), candidates.where(~is_secret)
    )
    reported_secrets = candidates.where(is_secret & ~is_weak).unionByName(
        secret_links.select("part.*")
    )
    non_secret_links = _find_nearest_partners(
        candidates.where(~is_secret & is_weak), reported_secrets
    )
    fallback_expr = f"if(part.role = '{SECRET}', part.start, partner.start) AS fallback"
    return secret_links.union(non_secret_links).selectExpr(
        "inline(array(part, partner))", fallback_expr
    )


def _find_nearest_partners(candidates: DataFrame, partners: DataFrame) -> DataFrame:
    """Pair each candidate (``part``) with the nearest ``partner`` in a required role.

    Uses one forward and one backward window pass over each scope.
    """
    by_required_role = candidates.selectExpr(
        _SCOPE_EXPR, "struct(*) AS part"
    ).withColumn("role", F.explode("part.needs"))
    combined = by_required_role.unionByName(
        partners.selectExpr(_SCOPE_EXPR, "role", "struct(*) AS partner"),
        allowMissingColumns=True,
    )
    prev_expr, next_expr = (
        f"last(partner, true) OVER (PARTITION BY scope, role ORDER BY {sort_key}, part, partner ROWS UNBOUNDED PRECEDING)"
        for sort_key in (
            "coalesce(partner.end, part.start)",
            "coalesce(partner.start, part.end) DESC",
        )
    )
    neighbors = combined.selectExpr(
        "part", f"array({prev_expr}, {next_expr}) AS sides"
    ).where("part IS NOT NULL")
    pairs = neighbors.selectExpr("part", "explode(sides) AS partner").where(
        "partner IS NOT NULL"
    )
    distance = F.expr("greatest(partner.start - part.end, part.start - partner.end)")
    return pairs.groupBy("part").agg(
        F.min_by("partner", F.struct(distance, "partner.start", "partner")).alias(
            "partner"
        )
    )


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    ship_package(docs.sparkSession)
    strong_first = sorted(detectors, key=lambda detector: bool(detector.needs))
    # Texts with no secret or strong candidate produce no results, so filter them out in a single RE2 scan.
    prefilter_pattern = "|".join(
        detector.pattern
        for detector in detectors
        if detector.role == SECRET or not detector.needs
    )
    candidate_type = to_arrow_type(StructType.fromDDL(_CANDIDATE_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filtered = batch.filter(
                pc.match_substring_regex(batch["text"], prefilter_pattern)
            )
            for row_slice in block_slices(filtered["text"]):
                rows = zip(*filtered[row_slice].to_pydict().values())
                candidates = [
                    (*key, *candidate)
                    for *key, text in rows
                    for candidate in _scan_text(text, strong_first)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(candidates, candidate_type)
                )

    return docs.select(
        "doc_id", text_hash(docs), F.expr("string(text) AS text")
    ).mapInArrow(scan_batches, _CANDIDATE_SCHEMA)


def _scan_text(text: str, detectors: Sequence[Detector]) -> Iterator[tuple]:
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
    covered = bytearray(len(text))
    for detector in detectors:
        for match in detector.matches(text):
            start, end = match.span(match.re.groups)
            if not detector.needs or covered.find(0, start, end) >= 0:
                covered[start:end] = b"\1" * (end - start)
                scope = bisect(scope_ends, start)
                yield scope, detector.kind, detector.role, list(
                    detector.needs
                ), start, end, match.start()


def _looks_generated(value: str) -> bool:
    """Return whether a value has both letters and digits and at least 3.5 bits of entropy per character."""
    counts = Counter(value)
    entropy = -sum(
        count / len(value) * math.log2(count / len(value)) for count in counts.values()
    )
    return (
        entropy >= 3.5
        and any(map(str.isdigit, counts))
        and any(map(str.isalpha, counts))
    )
