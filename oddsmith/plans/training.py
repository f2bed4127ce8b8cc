"""Shared steps for the jobs that train a model on historical applications."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.models.boosting import BoostedTrees
from oddsmith.models.forest import Forest, ForestLearner
from oddsmith.models.prediction import with_predictions
from oddsmith.models.rules import RuleTable
from oddsmith.models.search import TUNING_FOLDS, Model, Tuned
from oddsmith.models.storage import model_to_table
from oddsmith.models.trees import MAX_BINS, CutPoints
from oddsmith.operators.binning import bin_features
from oddsmith.operators.bins import Bins
from oddsmith.operators.blocks import RowBlocks
from oddsmith.operators.frames import with_sql
from oddsmith.operators.metrics import RankingMetrics, confusion_matrix
from oddsmith.operators.profiling import split_by_role
from oddsmith.operators.split_search import INFORMATION_VALUE, BinningRule
from oddsmith.operators.splitting import split_rows
from oddsmith.plans.encoding import (
    STANDARD_SCORES,
    fit_standard_scores,
    standard_scores,
)
from oddsmith.plans.inputs import labelled_applications
from oddsmith.sources.columns import CREDIT_FEATURES
from oddsmith.sources.runs import Run
from oddsmith.sources.tables import repartition_if_small

TRAIN, TEST = "split = 'train'", "split = 'test'"
ROW_COLUMNS = ("app_id", "split", "is_bad")

CREDIT_NUMERIC_IV_RULE = BinningRule(
    INFORMATION_VALUE, min_bins=3, max_bins=12, min_gain=0.05
)
CREDIT_CATEGORICAL_IV_RULE = BinningRule(
    INFORMATION_VALUE, min_bins=3, max_bins=8, min_gain=0.05
)


@dataclass(frozen=True)
class ModelInputs:
    """Training and test rows, with a unique ``key`` column and the numeric feature columns listed in ``names``."""

    rows: DataFrame
    names: Sequence[str]
    key: str = "app_id"

    def training_blocks(self) -> RowBlocks:
        return RowBlocks.of(
            self.rows.filter(TRAIN), self.names, "is_bad", "fold", self.key
        )

    def cut_points(self, max_bins: int = MAX_BINS) -> CutPoints:
        """Compute the candidate tree split thresholds from the training set."""
        return CutPoints.of(self.rows.filter(TRAIN), self.names, max_bins)

    def forest_learner(self, cut_points: CutPoints) -> ForestLearner:
        return ForestLearner(self.rows.filter(TRAIN), self.names, self.key, cut_points)

    def predict(
        self,
        predict_fn: Callable[[np.ndarray], Mapping[str, np.ndarray]],
        output_schema: str,
    ) -> DataFrame:
        """Return all rows with the columns that ``predict_fn`` computes from their features."""
        return with_predictions(self.rows, self.names, predict_fn, output_schema)

    def with_probability(self, model: Model) -> DataFrame:
        """Return all rows with the model's ``p_bad``, which is null if any feature is missing.

        Boosted and single trees are converted to Spark expressions. A forest has too many nodes to compile.
        """
        if isinstance(model, BoostedTrees):
            rules = RuleTable.of_boosted(model, self.names)
            p_bad_sql = "1 / (1 + exp(-p_bad))"
        elif isinstance(model, Forest) and len(model.trees) == 1:
            rules = RuleTable.of_forest(model, self.names)
            p_bad_sql = "p_bad"
        else:
            return self.predict(
                lambda x: {"p_bad": model.probability(x)}, "p_bad double"
            )
        any_missing_sql = " OR ".join(
            f"{sql.present(self.rows, name)} IS NULL" for name in self.names
        )
        return with_sql(
            rules.with_total(self.rows, "p_bad"),
            {"p_bad": f"if({any_missing_sql}, NULL, {p_bad_sql})"},
        )


def split_applications(
    spark: SparkSession, data_dir: str, num_folds: int = TUNING_FOLDS
) -> DataFrame:
    """Split the labelled applications into a stratified 20% test set and cross-validation folds for training."""
    return repartition_if_small(
        split_rows(labelled_applications(spark, data_dir), "app_id", folds=num_folds),
        "app_id",
        reused=True,
    )


def fit_woe_bins(
    run: Run,
    train_df: DataFrame,
    features: Sequence[str],
    numeric_rule: BinningRule,
    categorical_rule: BinningRule,
) -> Bins:
    """Bin features by type, drop those whose bins collapse, write ``woe_maps`` and return the saved bins."""
    binning_result = bin_features(
        train_df, *split_by_role(train_df, features), numeric_rule, categorical_rule
    )
    return Bins.from_table(
        run.save("woe_maps", binning_result.bins.to_table(run.spark))
    )


def fit_credit_bins(run: Run, apps_df: DataFrame) -> Bins:
    """Fit information-value bins for the credit features on the training set."""
    return fit_woe_bins(
        run,
        apps_df.filter(TRAIN),
        CREDIT_FEATURES,
        CREDIT_NUMERIC_IV_RULE,
        CREDIT_CATEGORICAL_IV_RULE,
    )


def binned_inputs(apps_df: DataFrame, bins: Bins) -> ModelInputs:
    """Build scorecard model inputs by replacing each feature with its bin's weight of evidence (WoE)."""
    return ModelInputs(bins.encode(apps_df, suffix=""), bins.features)


def standardized_inputs(run: Run, apps_df: DataFrame) -> ModelInputs:
    """Build machine-learning model inputs by standardising the WoE-encoded and numeric features."""
    woe_maps, scaler = fit_standard_scores(run, apps_df.filter(TRAIN))
    return ModelInputs(
        standard_scores(apps_df, woe_maps, scaler, [*ROW_COLUMNS, "fold"]),
        STANDARD_SCORES,
    )


def quality_reports(predictions_df: DataFrame, risk: str = "p_bad") -> dict:
    """Build the evaluation reports for :meth:`Run.save_all`: ``test_confusion`` (recall, precision, accuracy)
    and ``test_power`` (AUC, Gini, KS). Test rows without a prediction are excluded."""
    test_df = predictions_df.filter(TEST)
    return {
        "test_confusion": confusion_matrix(test_df, F.col("predicted") == 1),
        "test_power": lambda: RankingMetrics.of(test_df, risk).power(),
    }


def publish_results(
    run: Run,
    scored_df: DataFrame,
    model: object,
    tuning_result: Tuned | None = None,
    risk: str = "p_bad",
    bad_if: str = "p_bad > 0.5",
    details: Sequence[str] = (),
    curves: Callable[[DataFrame], Mapping[str, DataFrame]] = lambda _: {},
    **reports: DataFrame,
) -> DataFrame:
    """Write and return the ``predictions``, with any tuned hyperparameters as columns, and finish the run.

    Also writes the ``model``, its :func:`quality_reports`, the hyperparameter ``search`` scores, the ``curves``
    computed from the predictions, and any additional ``reports``.
    """
    predictions_df = scored_df.selectExpr(
        *ROW_COLUMNS, risk, f"int({bad_if}) AS predicted", *details
    )
    if tuning_result:
        predictions_df = predictions_df.withColumns(
            {k: F.lit(v) for k, v in tuning_result.settings.items()}
        )
        reports["search"] = tuning_result.to_table(run.spark)
    if isinstance(model, MLWritable):
        run.save_stage("model", model)
    else:
        reports["model"] = model_to_table(run.spark, model)
    saved_df = run.save("predictions", predictions_df)
    run.finish(**quality_reports(saved_df, risk), **curves(saved_df), **reports)
    return saved_df
