"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.decontamination import Decontamination
from oddsmith.llm.jaccard_join import JaccardJoin
from oddsmith.llm.jobs import TOKENIZER_FILENAME, get_pseudonym_key
from oddsmith.llm.packing import pack_sequences, explode_pieces
from oddsmith.llm.pseudonyms import pseudonymize
from oddsmith.llm.quality_rules import QualityRules
from oddsmith.llm.tables import read_table, store
from oddsmith.llm.tokenizing import resolve_tokenizer_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, empty, short and repetitive texts, and outliers within each language and source."""
    return QualityRules().filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest-id row per cluster. Also applies to null and duplicate ids."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Each row is checked independently."""
    return Decontamination().filter(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and mask credentials. No rows are dropped, and null texts stay null.

    Replacements can change the text length, so ``n_chars`` is recomputed if present.
    """
    masked_df = pseudonymize(docs, get_pseudonym_key(spark), mask_credentials=True)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the pieces with their token ids."""
    return explode_pieces(
        pack_sequences(docs, resolve_tokenizer_path(TOKENIZER_FILENAME))
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
