"""Jobs that run each corpus operator on its full table under ``data_dir`` with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.credentials import DETECTORS, find_credentials
from oddsmith.llm.decontamination import Decontamination
from oddsmith.llm.exact_dedup import ExactDedup
from oddsmith.llm.jaccard_join import JaccardJoin
from oddsmith.llm.kneser_ney import KneserNey
from oddsmith.llm.packing import pack_sequences, explode_pieces
from oddsmith.llm.pseudonyms import pseudonymize_text
from oddsmith.llm.quality_classifier import CoTraining
from oddsmith.llm.quality_rules import QualityRules
from oddsmith.llm.tables import read_table, text_hash
from oddsmith.llm.tokenizing import resolve_tokenizer_path
from oddsmith.llm.url_filter import RULE_SCHEMA, apply_url_rules
from oddsmith.operators.frames import create_local_df
from oddsmith.sources.tables import repartition_if_small

log = logging.getLogger(__name__)

TOKENIZER_FILENAME = "byte_bpe_50k.json"
PSEUDONYM_KEY_CONF = "spark.oddsmith.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "a public key for trial runs"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# DuckDB reference query for ``judge_page_urls``, without a trie.
URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
# DuckDB reference query for ``find_exact_copies``, without fingerprints.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject documents that are short, repetitive or outliers by language and source."""
    return QualityRules().judge(_read_documents(spark, data_dir))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per piece, with a checksum of its token ids."""
    return explode_pieces(
        pack_sequences(
            _read_documents(spark, data_dir),
            resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        )
    ).drop("ids")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule in ``URL_RULES`` that matches its URL, defaulting to allow."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin().classes(_read_documents(spark, data_dir))


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six sevenths of the documents, then score all documents with it."""
    docs = _read_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = KneserNey.train(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match.

    The best match has the highest similarity. Ties are broken by higher score, then by larger ``item_id``.
    """
    docs = _read_documents(spark, data_dir)
    leaks = Decontamination().leaks(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.max(F.struct("similarity", "score", "item_id")).alias("best")
    return (
        _summarize_per_document(
            read_table(spark, data_dir, "documents"),
            leaks,
            F.count("*").alias("items"),
            best_match,
        )
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "best.*",
        )
        .fillna(0, ["similarity", "score"])
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train a content and a metadata classifier from the quality labels, and score every document."""
    return CoTraining().classify(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and list the PII types replaced."""
    docs = read_table(spark, data_dir, "documents")
    pseudonymized = docs.select(
        "doc_id",
        pseudonymize_text(F.col("text"), get_pseudonym_key(spark)).alias("own"),
    )
    return pseudonymized.selectExpr(
        "doc_id", "own.text", "bigint(size(own.replaced)) AS n_replaced", "own.replaced"
    )


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans as ``kind:start:end``, with counts and a digest of high-confidence spans.

    A high-confidence span covers the full pattern match, so for an assignment it starts at the variable name.
    """
    high_confidence = [detector.kind for detector in DETECTORS if not detector.needs]
    rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    start = F.when(F.col("kind").isin(high_confidence), F.col("match_start")).otherwise(
        F.col("start")
    )
    span = F.struct(
        start, rank, "kind", F.concat_ws(":", "kind", start, "end").alias("label")
    )
    docs = read_table(spark, data_dir, "documents")
    spans = F.coalesce("found", F.array())

    def filter_spans(*kinds: str):
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return _summarize_per_document(
        docs, find_credentials(docs), F.sort_array(F.collect_list(span)).alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence
        ),
        F.sha2(F.array_join(filter_spans(*high_confidence)["label"], ","), 256).alias(
            "base_sha256"
        ),
        F.array_join(spans["label"], ",").alias("spans"),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    return ExactDedup().groups(read_table(spark, data_dir, "documents"))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, or warn and fall back to the public demo key."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_CONF, None)):
        log.warning(
            "%s is unset, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or DEMO_PSEUDONYM_KEY


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def _summarize_per_document(
    docs: DataFrame, findings: DataFrame, *aggs: Column
) -> DataFrame:
    """Aggregate ``findings`` by id and text hash and left join to ``docs``; rows without findings get nulls."""
    join_key = F.expr("struct(bigint(doc_id) AS doc_id, text_hash) AS key")
    doc_keys = docs.select("doc_id", text_hash(docs)).select("doc_id", join_key)
    return doc_keys.join(findings.groupBy(join_key).agg(*aggs), "key", "left")
