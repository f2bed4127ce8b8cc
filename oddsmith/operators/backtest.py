"""Expanding-window backtest that compares a scorecard with a model refitted on all earlier periods."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.functions.evidence import CLASS_COUNTS
from oddsmith.models.linear import fit_logistic
from oddsmith.models.search import Trial
from oddsmith.operators.bins import Bins
from oddsmith.operators.blocks import Block, RowBlocks
from oddsmith.operators.frames import create_local_df
from oddsmith.operators.metrics import RankingMetrics
from oddsmith.operators.monitoring import Bands
from oddsmith.operators.scorecard import Scorecard
from oddsmith.session import run_concurrently, checkpoint

REFIT_C = 0.1


def backtest(df: DataFrame, card: Scorecard, bands: Bands) -> DataFrame:
    """Backtest on labelled rows, returning one row per ``period`` whose earlier rows contain both classes.

    ``history`` counts those earlier rows. ``saved_auc`` and ``saved_ks`` evaluate the scorecard's scores,
    capped at ``bands.high``, and ``psi`` compares them with historical scores. ``refit_auc`` and ``refit_ks``
    evaluate a model with the same bins refitted on history only. They exclude the ``unseen`` rows, which
    fall in a bin with no historical data. Rows with a null period or score are dropped.
    """
    spark = df.sparkSession
    indices = {bin_: bin_idx for bin_idx, bin_ in enumerate(card.bins)}
    scored = card.score(df, cap=bands.high)
    exprs = {
        f"place_{i}": card.bins.lookup(df, name, indices.get, "int")
        for i, name in enumerate(card.bins.features)
    }
    binned = checkpoint(
        card.bins.with_lookups(scored, exprs).select(
            "period", "is_bad", "score", *exprs
        )
    ).dropna()

    period_rows = sorted(
        binned.groupBy("period")
        .agg(*map(F.expr, CLASS_COUNTS), bands.counts())
        .collect()
    )
    periods = [period for period, *_ in period_rows]
    counts = np.array(
        [[good, bad, *band_counts] for _, good, bad, band_counts in period_rows]
    )
    history_counts = counts.cumsum(axis=0) - counts
    eval_indices = [
        idx for idx, history in enumerate(history_counts) if history[:2].all()
    ]

    exploded = binned.selectExpr(
        "period", "is_bad", f"explode({sql.array(exprs)}) AS place"
    )
    bin_counts = np.zeros((len(periods), len(indices), 2), dtype=int)
    for period, bin_idx, *class_counts in (
        exploded.groupBy("period", "place").agg(*map(F.expr, CLASS_COUNTS)).collect()
    ):
        bin_counts[periods.index(period), bin_idx] = class_counts
    period_no = (
        F.array_position(F.lit(periods).cast("array<date>"), F.col("period")) - 1
    )
    with RowBlocks.of(
        binned.withColumn("period_no", period_no), list(exprs), "is_bad", "period_no"
    ) as blocks:
        refit_tasks = [
            partial(_refit, blocks, card.bins, bin_counts[:idx].sum(axis=0), idx)
            for idx in eval_indices
        ]
        refit_terms = run_concurrently(spark, refit_tasks)

    stats = [
        (
            periods[idx],
            int(history_counts[idx, :2].sum()),
            _stability_index(history_counts[idx], counts[idx]),
            terms,
        )
        for idx, terms in zip(eval_indices, refit_terms)
    ]
    # One row per period, so it is small enough to broadcast.
    lookup = F.broadcast(
        create_local_df(
            spark, stats, "period date, history bigint, psi double, terms array<double>"
        )
    )
    risks = binned.join(lookup, "period").withColumn(
        "refit", F.expr(" + ".join(f"terms[{name}]" for name in exprs))
    )
    saved = RankingMetrics.of(
        risks.withColumn("risk", -F.col("score")), "risk", ["period"], few_values=True
    ).power()
    refit_metrics = RankingMetrics.of(risks, "refit", ["period"]).power()
    refit = refit_metrics.selectExpr(
        "period", "struct(good + bad AS n, auc, ks) AS refit"
    )
    return (
        saved.join(lookup, "period")
        .join(refit, "period", "left")
        .selectExpr(
            *(
                "period",
                "history",
                "good",
                "bad",
                "auc AS saved_auc",
                "ks AS saved_ks",
                "psi",
            ),
            *(
                "good + bad - coalesce(refit.n, 0) AS unseen",
                "refit.auc AS refit_auc",
                "refit.ks AS refit_ks",
            ),
        )
    )


def _refit(
    blocks: RowBlocks, bins: Bins, counts: np.ndarray, periods: int
) -> list[float | None]:
    """Refit on the first ``periods`` periods and return each bin's log-odds contribution (None for empty bins)."""
    history_bins = [
        replace(bin_, good=int(good), bad=int(bad))
        for bin_, (good, bad) in zip(bins, counts)
    ]
    woe = np.array([bin_.woe for bin_ in Bins(history_bins).with_woe()])

    def encode_history(block: Block) -> Block:
        mask = block.fold < periods
        return Block(
            woe[block.x[mask].astype(int)],
            block.y[mask],
            block.fold[mask],
            block.lot[mask],
        )

    (model,) = fit_logistic(blocks.map(encode_history), [Trial({"c": REFIT_C})])
    coefs = model.terms(bins.features)
    return [
        coefs[b.feature] * bin_woe if b.good + b.bad else None
        for b, bin_woe in zip(history_bins, woe.tolist())
    ]


def _stability_index(expected: Sequence[int], actual: Sequence[int]) -> float:
    """Compute the PSI between two ``[good, bad, *band_counts]`` vectors. An empty band counts as one row."""
    expected_dist, actual_dist = (
        np.maximum(counts[2:], 1) / sum(counts[:2]) for counts in (expected, actual)
    )
    return float((expected_dist - actual_dist) @ np.log(expected_dist / actual_dist))
