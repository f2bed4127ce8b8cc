"""Jobs that each train, tune and evaluate one type of risk model on historical applications.

Each job holds out a stratified 20% test set, fits all steps on the remaining rows, and returns a prediction
for every labelled application. See :func:`oddsmith.plans.training.publish_results` for the common outputs.

Where a full grid search would need hundreds of expensive fits, the job uses coordinate search, tuning one
hyperparameter at a time over its whole range. ``exhaustive`` runs the full grid search instead. ``max_cells``
is the maximum number of bins per feature for tree splits.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.models import boosting, ensembles, factorization, kernel
from oddsmith.models.forest import ForestLearner
from oddsmith.models.linear import BAD_WEIGHTS, fit_linear_svm, tune_logistic
from oddsmith.models.network import fit_network
from oddsmith.models.prediction import with_mllib_probability, with_predictions
from oddsmith.models.search import (
    Tuned,
    coordinate_search_stages,
    parameter_grid,
    tune,
    tune_by_halving,
)
from oddsmith.models.storage import model_from_table, model_to_table
from oddsmith.models.trees import MAX_BINS
from oddsmith.operators import encoding
from oddsmith.operators.blocks import RowBlocks
from oddsmith.operators.cleaning import drop_incomplete_rows
from oddsmith.operators.features import FeatureCrosses, Standardizer
from oddsmith.operators.frames import create_local_df, with_sql
from oddsmith.operators.importance import rank_importances
from oddsmith.operators.metrics import RankingMetrics
from oddsmith.operators.profiling import histogram
from oddsmith.operators.splitting import split_rows
from oddsmith.plans.encoding import (
    CROSSED_FEATURES,
    STANDARD_SCORES,
    fit_sparse_records,
    sparse_records,
    standard_scores,
)
from oddsmith.plans.inputs import labelled_applications, read_live_requests
from oddsmith.plans.training import (
    TEST,
    TRAIN,
    ModelInputs,
    binned_inputs,
    publish_results,
    fit_credit_bins,
    split_applications,
    standardized_inputs,
)
from oddsmith.sources.columns import CATEGORICAL_FEATURES
from oddsmith.sources.runs import LatestRun, Run
from oddsmith.sources.tables import repartition_if_small

# Hyperparameter search space for each model.
SVM_C = tuple(tenths / 10 for tenths in range(1, 50))
KERNEL_AXES = {
    "c": SVM_C,
    "gamma": [round(i + 0.01, 2) for i in range(10)],
    "bad_weight": BAD_WEIGHTS,
}
TREE_AXES = {"depth": range(2, 10), "bad_weight": BAD_WEIGHTS}
FOREST_AXES = {"trees": range(50, 351, 50), **TREE_AXES}
ADABOOST_AXES = {"trees": range(50, 451, 50), "rate": (0.1, 0.3, 0.5, 0.7, 0.9)}
GRADIENT_AXES = {
    "trees": range(50, 351, 50),
    "depth": range(2, 5),
    "rate": [p / 100 for p in range(1, 47, 5)],
}
SECOND_ORDER_AXES = {
    "depth": range(2, 6),
    "min_child_weight": range(1, 4),
    "rate": [percent / 100 for percent in range(1, 27, 5)],
    "bad_weight": range(1, 5),
}
# Coordinate search order, with initial values for the hyperparameters tuned in later stages.
KERNEL_STAGES = coordinate_search_stages(
    KERNEL_AXES, {"c": 1.0, "bad_weight": 2}, ["gamma"], ["bad_weight"], ["c"]
)
FOREST_STAGES = coordinate_search_stages(
    FOREST_AXES, {"trees": 50, "depth": 4}, ["bad_weight"], ["depth"], ["trees"]
)
GRADIENT_STAGES = coordinate_search_stages(
    GRADIENT_AXES, {"trees": 50, "depth": 2}, ["rate"], ["depth", "trees"]
)
SECOND_ORDER_STAGES = coordinate_search_stages(
    SECOND_ORDER_AXES,
    {"depth": 2, "min_child_weight": 1, "rate": 0.26},
    *(["bad_weight"], ["min_child_weight"], ["depth", "rate"]),
)

SECOND_ORDER_TREES = 500
BLEND_HOLDOUT = 0.3
STACK_FOLDS = 5
PRODUCTION_STACK = "production_stack"


def woe_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the standard risk model: a tuned logistic regression on weight-of-evidence (WoE) encoded features.

    Also writes the ``test_roc_curve`` with its KS gaps, the ``precision_recall_curves`` of both splits,
    and ``test_density``, a histogram of the predicted probabilities by class.
    """
    run = Run(spark, "woe_logistic_model", output_dir)
    apps_df = split_applications(spark, data_dir)

    def build_curves(predictions_df: DataFrame) -> dict[str, DataFrame]:
        metrics = RankingMetrics.of(predictions_df, "p_bad", by=["split"])
        return {
            "test_roc_curve": metrics.roc_curve().filter(TEST),
            "precision_recall_curves": metrics.precision_recall_curve(),
            "test_density": histogram(
                predictions_df.filter(TEST), "p_bad", ["is_bad"], buckets=100
            ),
        }

    return _publish_logistic(
        run, binned_inputs(apps_df, fit_credit_bins(run, apps_df)), curves=build_curves
    )


def crossed_feature_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression with all pairwise crosses of fifteen binned features as extra inputs.

    Also writes ``cross_woe_maps``. Rows with a combination unseen in training get no prediction.
    """
    run = Run(spark, "crossed_feature_model", output_dir)
    apps_df = split_applications(spark, data_dir)
    bins = fit_credit_bins(run, apps_df)
    crosses = FeatureCrosses(
        bins, [feature for feature in CROSSED_FEATURES if feature in bins.features]
    )
    crossed_df = crosses.encode(
        apps_df, run.save("cross_woe_maps", crosses.fit_woe(apps_df.filter(TRAIN)))
    )
    return _publish_logistic(
        run,
        ModelInputs(bins.encode(crossed_df, suffix=""), bins.features + crosses.names),
    )


def leaf_feature_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression with the ``leaves`` of small boosted trees as extra interaction features."""
    run = Run(spark, "leaf_feature_model", output_dir)
    apps_df = split_applications(spark, data_dir)
    inputs = binned_inputs(apps_df, fit_credit_bins(run, apps_df))
    with inputs.training_blocks() as blocks:
        model = ensembles.fit_leaf_model(blocks, inputs.cut_points())
    return publish_results(
        run,
        model.score(inputs.rows, inputs.names),
        model,
        model.top,
        details=["leaves"],
    )


def factorization_machine_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a factorisation machine on sparse vectors of standardised numeric and one-hot categorical features.

    Also writes the ``scales`` and the named ``dimensions`` of the vectors.
    """
    run = Run(spark, "factorization_machine_model", output_dir)
    apps_df = split_applications(spark, data_dir)
    sparse_df = sparse_records(apps_df, *fit_sparse_records(run, apps_df.filter(TRAIN)))
    vector = factorization.sparse_vector()
    model = factorization.fit_factorization_machine(sparse_df.filter(TRAIN), vector)
    return publish_results(
        run,
        with_mllib_probability(sparse_df, vector, model),
        model,
        bad_if="p_bad >= 0.5",
    )


def decision_tree_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_cells: int = MAX_BINS,
) -> DataFrame:
    """Train a Gini decision tree, tuning depth and class weight by F1 with AUC as the tie-breaker."""
    run, inputs = _start_training_run(
        spark, data_dir, "decision_tree_model", output_dir
    )
    with inputs.forest_learner(inputs.cut_points(max_cells)) as learner:
        tuning_result = tune(
            inputs.training_blocks(),
            learner,
            [parameter_grid(**TREE_AXES)],
            tie_break="auc",
            refit_alongside=True,
        )
    return _publish_tuned(run, inputs, tuning_result)


def neural_network_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a neural network with two hidden layers of 50 ReLU units."""
    run, inputs = _start_training_run(
        spark, data_dir, "neural_network_model", output_dir
    )
    with inputs.training_blocks() as blocks:
        network = fit_network(blocks)
    return publish_results(run, inputs.with_probability(network), network)


def linear_svm_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear SVM, tuned by AUC. Outputs a ``margin`` rather than a probability."""
    run, inputs = _start_training_run(spark, data_dir, "linear_svm_model", output_dir)
    candidates = parameter_grid(c=SVM_C, bad_weight=BAD_WEIGHTS)
    with inputs.training_blocks() as blocks:
        tuning_result = tune(blocks, fit_linear_svm, [candidates], "auc")
    scored_df = with_sql(
        inputs.rows, {"margin": tuning_result.model.margin_sql(inputs.names)}
    )
    return publish_results(
        run,
        scored_df,
        tuning_result.model,
        tuning_result,
        risk="margin",
        bad_if="margin > 0",
    )


def kernel_svm_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exhaustive: bool = False,
    landmarks: int = kernel.NUM_LANDMARKS,
) -> DataFrame:
    """Train an RBF-kernel SVM, tuned by AUC, and calibrate its margin to a probability."""
    run, inputs = _start_training_run(spark, data_dir, "kernel_svm_model", output_dir)
    learner = partial(kernel.fit_kernel_svm, landmarks=landmarks)
    with inputs.training_blocks() as blocks:
        tuning_result = tune(
            blocks,
            learner,
            [parameter_grid(**KERNEL_AXES)] if exhaustive else KERNEL_STAGES,
            "auc",
        )
        svm = kernel.calibrate(blocks, tuning_result.model)
    scored_df = inputs.predict(
        lambda x: {"margin": svm.margin(x), "p_bad": svm.probability(x)},
        "margin double, p_bad double",
    )
    return publish_results(
        run, scored_df, svm, tuning_result, bad_if="margin > 0", details=["margin"]
    )


def random_forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exhaustive: bool = False,
    max_cells: int = MAX_BINS,
) -> DataFrame:
    """Train a random forest, tuned by F1 with AUC as the tie-breaker. Also writes ranked feature ``importances``."""
    run, inputs = _start_training_run(
        spark, data_dir, "random_forest_model", output_dir
    )
    with inputs.forest_learner(
        inputs.cut_points(max_cells)
    ) as learner, inputs.training_blocks() as blocks:
        tuning_result = tune(
            blocks,
            learner,
            [parameter_grid(**FOREST_AXES)] if exhaustive else FOREST_STAGES,
            tie_break="auc",
        )
    importances_df = rank_importances(
        spark, dict(zip(inputs.names, tuning_result.model.importances().tolist()))
    )
    return _publish_tuned(run, inputs, tuning_result, importances=importances_df)


def adaboost_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_cells: int = MAX_BINS,
) -> DataFrame:
    """Train Real AdaBoost on decision stumps, tuned by accuracy. Also writes ``staged_accuracy`` for both splits."""
    run, inputs = _start_training_run(spark, data_dir, "adaboost_model", output_dir)
    with inputs.training_blocks() as blocks:
        tuning_result = tune(
            blocks,
            boosting.adaboost(inputs.cut_points(max_cells)),
            [parameter_grid(**ADABOOST_AXES)],
            "accuracy",
        )
        train_accuracy = tuning_result.model.staged_accuracy(blocks)
    test_df = drop_incomplete_rows(inputs.rows.filter(TEST), inputs.names)
    test_accuracy = tuning_result.model.staged_accuracy(
        RowBlocks.of(test_df, inputs.names, "is_bad")
    )
    rows = [
        (num_rounds, *accuracies)
        for num_rounds, accuracies in enumerate(zip(train_accuracy, test_accuracy), 1)
    ]
    accuracy_df = create_local_df(
        spark, rows, "rounds int, train_accuracy double, test_accuracy double"
    )
    return _publish_tuned(
        run, inputs, tuning_result.renamed(trees="rounds"), staged_accuracy=accuracy_df
    )


def gradient_boosting_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exhaustive: bool = False,
    max_cells: int = MAX_BINS,
) -> DataFrame:
    """Train gradient-boosted trees, tuned by F1, with early stopping on a 10% holdout of the training set."""
    run, inputs = _start_training_run(
        spark, data_dir, "gradient_boosting_model", output_dir
    )
    learner = boosting.gradient_boosting(inputs.cut_points(max_cells)).resumable()
    with inputs.training_blocks() as blocks:
        tuning_result = tune(
            blocks,
            learner,
            [parameter_grid(**GRADIENT_AXES)] if exhaustive else GRADIENT_STAGES,
        )
    return _publish_tuned(run, inputs, tuning_result.renamed(trees="max_trees"))


def second_order_boosting_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exhaustive: bool = False,
    max_cells: int = MAX_BINS,
) -> DataFrame:
    """Train 500 regularised second-order boosted trees with a class weight, tuned by F1.

    Successive halving prunes weak candidates after partial training, and the best model is selected from
    the fully trained ones. The ``search`` table lists every score with the number of ``trees`` evaluated.
    """
    run, inputs = _start_training_run(
        spark, data_dir, "second_order_boosting_model", output_dir
    )
    learner = boosting.second_order_boosting(inputs.cut_points(max_cells))
    with inputs.training_blocks() as blocks:
        if exhaustive:
            tuning_result = tune(
                blocks,
                learner,
                [parameter_grid(**SECOND_ORDER_AXES, trees=[SECOND_ORDER_TREES])],
            )
        else:
            tuning_result = tune_by_halving(
                blocks, learner.resumable(), SECOND_ORDER_STAGES, SECOND_ORDER_TREES
            )
    return _publish_tuned(run, inputs, tuning_result).drop("trees")


def blended_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend a forest, a boosted model and a kernel SVM, with ``weights`` fitted on a holdout set."""
    run, inputs = _start_training_run(spark, data_dir, "blended_model", output_dir)
    split_df = split_rows(
        inputs.rows.filter(TRAIN), "app_id", BLEND_HOLDOUT, seed=1
    ).fillna({"fold": 2})
    forest = ForestLearner(split_df, inputs.names, "app_id", inputs.cut_points())
    with forest, RowBlocks.of(
        split_df, inputs.names, "is_bad", "fold", "app_id"
    ) as blocks:
        blend = ensembles.fit_blend(
            forest, blocks, forest.cuts, member_fold=1, weight_fold=2
        )
    scored_df = inputs.predict(blend.predict, "member_p array<double>, p_bad double")
    with_weights_df = scored_df.withColumn("weights", F.lit(blend.weights.tolist()))
    return publish_results(
        run,
        with_weights_df,
        blend,
        bad_if="p_bad >= 0.5",
        details=["member_p", "weights"],
    )


def stacked_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    average_folds: bool = False,
) -> DataFrame:
    """Stack a forest, a boosted model and a kernel SVM, fitting a logistic meta-model on out-of-fold probabilities.

    Test rows are scored by the last fold's base models or, with ``average_folds``, averaged over all folds.
    """
    run = Run(spark, "stacked_model", output_dir)
    inputs = standardized_inputs(run, split_applications(spark, data_dir, STACK_FOLDS))
    stack = _fit_stack(inputs)
    scored_df = _predict_stack(
        inputs, stack, F.coalesce("fold", F.lit(0 if average_folds else STACK_FOLDS))
    )
    return publish_results(
        run,
        scored_df,
        stack,
        details=["fold", "member_p"],
        search=stack.top.to_table(spark),
    )


def predict_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the stacked model on all historical applications, save it, and score live requests from the saved run.

    Writes ``woe_maps``, ``scales`` and ``model`` as one run of ``production_stack``, then calls
    :func:`predict_requests`.
    """
    # Default to a dedicated directory, otherwise the latest run could belong to another caller.
    output_dir = output_dir or Run(spark, "predict_with_saved_model").folder
    run = Run(spark, PRODUCTION_STACK, output_dir)
    train_df = split_rows(
        labelled_applications(spark, data_dir),
        "app_id",
        test_share=0,
        folds=STACK_FOLDS,
    )
    stack = _fit_stack(
        standardized_inputs(run, repartition_if_small(train_df, "app_id", reused=True))
    )
    run.finish(model=model_to_table(spark, stack), search=stack.top.to_table(spark))
    return predict_requests(read_live_requests(spark, data_dir), output_dir)


def predict_requests(requests_df: DataFrame, output_dir: str) -> DataFrame:
    """Score requests using only the artifacts of the latest completed ``production_stack`` run, without refitting.

    Writes ``predictions``, and ``refused`` for requests with a category or null unseen in training.
    """
    latest_run = LatestRun(requests_df.sparkSession, PRODUCTION_STACK, output_dir)
    woe_maps = latest_run.table("woe_maps")
    scaler = Standardizer.from_table(latest_run.table("scales"))
    flagged_df = requests_df.withColumn(
        "new_nulls", encoding.new_nulls(requests_df, woe_maps, CATEGORICAL_FEATURES)
    )
    inputs = ModelInputs(
        standard_scores(flagged_df, woe_maps, scaler, ["request_id", "new_nulls"]),
        STANDARD_SCORES,
    )
    predictions_df = _predict_stack(
        inputs, model_from_table(latest_run.table("model")), F.lit(STACK_FOLDS)
    ).selectExpr(
        "request_id",
        "CASE WHEN size(new_nulls) > 0 THEN 'new_null' WHEN p_bad IS NULL THEN 'unseen' ELSE 'ok' END AS status",
        "member_p",
        "p_bad",
        "int(p_bad > 0.5) AS predicted",
    )
    run = Run(requests_df.sparkSession, "predict_with_saved_model", output_dir)
    predictions_df = run.save("predictions", predictions_df)
    run.finish(
        refused=predictions_df.filter("status != 'ok'").select("request_id", "status")
    )
    return predictions_df


def _fit_stack(inputs: ModelInputs) -> ensembles.Stack:
    with inputs.forest_learner(
        inputs.cut_points()
    ) as forest, inputs.training_blocks() as blocks:
        return ensembles.fit_stack(forest, blocks, forest.cuts, STACK_FOLDS)


def _predict_stack(
    inputs: ModelInputs, stack: ensembles.Stack, member_fold: Column
) -> DataFrame:
    return with_predictions(
        inputs.rows.withColumn("member_fold", member_fold),
        ["member_fold", *inputs.names],
        lambda x: stack.predict(x[:, 1:], fold=x[:, 0]),
        "member_p array<double>, p_bad double",
    )


def _start_training_run(
    spark: SparkSession, data_dir: str, job: str, output_dir: str | None
) -> tuple[Run, ModelInputs]:
    run = Run(spark, job, output_dir)
    return run, standardized_inputs(run, split_applications(spark, data_dir))


def _publish_logistic(run: Run, inputs: ModelInputs, **options) -> DataFrame:
    with inputs.training_blocks() as blocks:
        tuning_result = tune_logistic(blocks)
    scored_df = with_sql(
        inputs.rows, {"p_bad": tuning_result.model.probability_sql(inputs.names)}
    )
    return publish_results(
        run,
        scored_df,
        tuning_result.model,
        tuning_result,
        weights=tuning_result.model.to_table(run.spark, inputs.names),
        **options,
    )


def _publish_tuned(
    run: Run, inputs: ModelInputs, tuning_result: Tuned, **reports: DataFrame
) -> DataFrame:
    return publish_results(
        run,
        inputs.with_probability(tuning_result.model),
        tuning_result.model,
        tuning_result,
        **reports,
    )
