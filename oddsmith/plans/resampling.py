"""Jobs for train/test splitting and class rebalancing of the applications.

The neighbour-based jobs use only applications with no missing values in the seven numeric features, and
compute unscaled Euclidean distance on those features.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators import sampling
from oddsmith.operators.cleaning import BAD, GOOD, drop_incomplete_rows
from oddsmith.operators.features import PrincipalComponents
from oddsmith.operators.joins import shuffle_join
from oddsmith.operators.neighbour_graph import approximate_neighbours
from oddsmith.operators.neighbour_sampling import (
    EITHER,
    NeighbourSampler,
    Search,
    partial_smote,
)
from oddsmith.operators.neighbours import as_points, from_points
from oddsmith.operators.splitting import consecutive_folds, split_rows
from oddsmith.plans.inputs import (
    LOAN_MODEL,
    encode_complete_rows,
    labelled_applications,
    labelled_loans,
    load_bins,
)
from oddsmith.session import run_concurrently, checkpoint
from oddsmith.sources.columns import NUMERIC_FEATURES
from oddsmith.sources.runs import Run
from oddsmith.sources.tables import repartition_if_small

BORDERLINE_KINDS = (1, 2)
NEIGHBOUR_RECALL = 0.95


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the applications into 80% training and 20% test rows, with exact stratification by class."""
    return split_rows(labelled_applications(spark, data_dir), "app_id").select(
        "app_id", "is_bad", "split"
    )


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the applications, in id order, to five folds for stacking and three stratified folds for tuning."""
    df = labelled_applications(spark, data_dir)
    tasks = [
        lambda: consecutive_folds(df, "app_id", 5),
        lambda: consecutive_folds(df, "app_id", 3, stratified=True),
    ]
    fold_col, stratified_fold_col = run_concurrently(spark, tasks)
    return df.select(
        "app_id",
        "is_bad",
        fold_col.alias("fold"),
        stratified_fold_col.alias("stratified_fold"),
    )


def random_undersample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Undersample good applications, with replacement, to match the bad count. Writes ``sample``."""
    copy_counts_df = sampling.undersample(
        labelled_applications(spark, data_dir), "app_id"
    )
    return _publish_sample(Run(spark, "random_undersample", output_dir), copy_counts_df)


def random_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly oversample bad applications to match the good count. Writes ``sample``."""
    copy_counts_df = sampling.oversample(
        labelled_applications(spark, data_dir), "app_id"
    )
    return _publish_sample(Run(spark, "random_oversample", output_dir), copy_counts_df)


def easy_ensemble_subsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample balanced EasyEnsemble subsets that together cover most good applications. Writes ``subsets``."""
    df = labelled_applications(spark, data_dir).select(
        "app_id", "is_bad", *NUMERIC_FEATURES
    )
    outputs = Run(spark, "easy_ensemble_subsets", output_dir).finish(
        subsets=sampling.easy_ensemble(df, "app_id")
    )
    return outputs["subsets"].select("subset_no", "is_bad", "slot", "app_id")


def balance_cascade_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample BalanceCascade subsets, each round dropping the good applications that a tree classifies correctly."""
    subsets_df = sampling.balance_cascade(
        _complete_applications(spark, data_dir), "app_id", NUMERIC_FEATURES
    )
    return subsets_df.select("subset_no", "app_id", "is_bad", "retired")


def near_miss_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply NearMiss-1: keep the good applications closest to their three nearest bad applications."""
    return (
        _sampler(spark, data_dir).near_miss(version=1).withColumnRenamed("id", "app_id")
    )


def near_miss_farthest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply NearMiss-2: keep the good applications closest to their three farthest bad applications."""
    return (
        _sampler(spark, data_dir).near_miss(version=2).withColumnRenamed("id", "app_id")
    )


def near_miss_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply NearMiss-3: take each bad application's good neighbours as candidates, and keep the most distant."""
    return (
        _sampler(spark, data_dir).near_miss(version=3).withColumnRenamed("id", "app_id")
    )


def tomek_link_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for removal the good applications in Tomek links (mutual nearest neighbours of opposite classes)."""
    return _sampler(spark, data_dir).tomek_links().withColumnRenamed("id", "app_id")


def edited_neighbour_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply edited nearest neighbours (ENN): flag for removal the good applications that 3-NN misclassifies."""
    return (
        _sampler(spark, data_dir).edited_neighbours().withColumnRenamed("id", "app_id")
    )


def smote_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate synthetic bad applications with SMOTE to balance the classes. Writes the ``balanced`` dataset."""
    sampler = _sampler(spark, data_dir)
    synthetic_df = checkpoint(sampler.smote())
    balanced_df = from_points(sampler.with_synthetic(synthetic_df), NUMERIC_FEATURES)
    Run(spark, "smote_rows", output_dir).finish(balanced=balanced_df)
    return from_points(synthetic_df, NUMERIC_FEATURES)


def borderline_smote_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate synthetic bad applications near the class boundary with both Borderline-SMOTE variants.

    Writes the balanced datasets ``balanced_kind_1`` and ``balanced_kind_2``.
    """
    sampler = _sampler(spark, data_dir)
    variants = zip(BORDERLINE_KINDS, sampler.borderline_smote(BORDERLINE_KINDS))
    tagged_dfs = [df.selectExpr(f"{kind} AS kind", "*") for kind, df in variants]
    synthetic_df = checkpoint(reduce(DataFrame.unionByName, tagged_dfs))
    balanced = {
        kind: sampler.with_synthetic(synthetic_df.filter(F.col("kind") == kind))
        for kind in BORDERLINE_KINDS
    }
    tables = {
        f"balanced_kind_{kind}": from_points(df, NUMERIC_FEATURES)
        for kind, df in balanced.items()
    }
    Run(spark, "borderline_smote_rows", output_dir).finish(**tables)
    return from_points(synthetic_df, NUMERIC_FEATURES)


def partial_smote_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the encoded loans with Borderline-SMOTE, using only a sample of the good loans to reduce cost."""
    df = partial_smote(_loan_points(spark, data_dir))
    return df.selectExpr(
        "id AS loan_id",
        "synthetic_no",
        "origin",
        "neighbour_id",
        "gap",
        "point AS coords",
    )


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each encoded loan's five nearest neighbours at ~95% recall, for resampling when exact k-NN is too costly."""
    neighbours_df = approximate_neighbours(
        _loan_points(spark, data_dir), k=5, recall=NEIGHBOUR_RECALL
    )
    return neighbours_df.selectExpr(
        "id AS loan_id", "neighbour_no", "neighbour_id", "distance"
    )


def resampling_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every sampler and project each result onto the first two principal components of the original data.

    Returns one row per ``method``, ``subset_no`` and sampled row. ``copy_no`` distinguishes duplicates of an
    application; synthetic rows have a ``synthetic_no`` and the ``app_id`` of their base row. Writes these
    ``projections``, a ``summary`` of each sample's count, mean and standard deviation by class, and the PCA ``axes``.
    """
    run = Run(spark, "resampling_study", output_dir)
    df = _complete_applications(spark, data_dir)
    pca, *samples = run_concurrently(
        spark,
        [
            lambda: PrincipalComponents.fit(df, NUMERIC_FEATURES),
            lambda: {
                "balance_cascade": sampling.balance_cascade(
                    df, "app_id", NUMERIC_FEATURES
                )
            },
            lambda: _neighbour_samples(df),
            lambda: {
                "original": df,
                "random_under": sampling.repeat_rows(
                    sampling.undersample(df, "app_id")
                ),
                "random_over": sampling.repeat_rows(sampling.oversample(df, "app_id")),
                "easy_ensemble": sampling.easy_ensemble(df, "app_id").withColumnRenamed(
                    "slot", "copy_no"
                ),
            },
        ],
    )
    tagged_dfs = [
        sample.withColumn("method", F.lit(method))
        for group in samples
        for method, sample in group.items()
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    projected_df = pca.project(
        combined_df.fillna({"subset_no": 1, "copy_no": 1, "synthetic_no": 0})
    )
    columns = (
        "method",
        "subset_no",
        "app_id",
        "copy_no",
        "synthetic_no",
        "is_bad",
        "pc1",
        "pc2",
    )
    projections_df = run.save("projections", projected_df.select(*columns))
    agg_exprs = [
        F.expr(f"{stat}({axis}) AS {axis}_{stat}")
        for axis in ("pc1", "pc2")
        for stat in ("mean", "std")
    ]
    summary_df = projections_df.groupBy("method", "subset_no", "is_bad").agg(
        F.count("*").alias("n"), *agg_exprs
    )
    run.finish(summary=summary_df, axes=pca.to_table(spark))
    return projections_df


def _neighbour_samples(rows: DataFrame) -> dict[str, DataFrame]:
    """Return the results of the eight neighbour-based samplers by method. They share five neighbour searches."""
    sampler = NeighbourSampler(as_points(rows, "app_id", NUMERIC_FEATURES))
    sampler.prepare(
        Search(EITHER, EITHER, 10),
        Search(GOOD, BAD, 3),
        Search(GOOD, BAD, 3, farthest=True),
        Search(BAD, GOOD, 5),
        Search(BAD, BAD, 5),
    )
    undersamplers = {
        "near_miss_1": lambda: sampler.near_miss(1),
        "near_miss_2": lambda: sampler.near_miss(2),
        "near_miss_3": lambda: sampler.near_miss(3),
        "tomek_links": lambda: sampler.tomek_links().filter("NOT removed"),
        "edited_neighbours": lambda: sampler.edited_neighbours().filter("NOT removed"),
    }
    smote_df, borderline_dfs, *retained_dfs = run_concurrently(
        rows.sparkSession,
        [
            sampler.smote,
            lambda: sampler.borderline_smote(BORDERLINE_KINDS),
            *undersamplers.values(),
        ],
    )
    synthetic = {"smote": smote_df} | {
        f"borderline_smote_{k}": df for k, df in zip(BORDERLINE_KINDS, borderline_dfs)
    }
    samples = {
        m: shuffle_join(sampler.points, df, "id", "left_semi")
        for m, df in zip(undersamplers, retained_dfs)
    }
    samples |= {m: sampler.with_synthetic(df) for m, df in synthetic.items()}
    return {
        m: from_points(df, NUMERIC_FEATURES).withColumnRenamed("id", "app_id")
        for m, df in samples.items()
    }


def _complete_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labelled_applications(spark, data_dir).select(
        "app_id", "is_bad", *NUMERIC_FEATURES
    )
    return repartition_if_small(
        drop_incomplete_rows(df, NUMERIC_FEATURES), "app_id", reused=True
    )


def _sampler(spark: SparkSession, data_dir: str) -> NeighbourSampler:
    return NeighbourSampler(
        as_points(_complete_applications(spark, data_dir), "app_id", NUMERIC_FEATURES)
    )


def _loan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = load_bins(spark, data_dir, LOAN_MODEL)
    loans_df = repartition_if_small(labelled_loans(spark, data_dir), "loan_id")
    return checkpoint(
        as_points(encode_complete_rows(loans_df, bins), "loan_id", bins.features)
    )


def _publish_sample(run: Run, copy_counts_df: DataFrame) -> DataFrame:
    run.finish(sample=sampling.repeat_rows(copy_counts_df))
    return copy_counts_df.select("app_id", "is_bad", "copies")
