"""Out-of-bag (OOB) evaluation of a random forest, without a test set or a second fit (Breiman, 2001).

Each tree's bootstrap sample excludes about 37% of the rows, and a row is scored only by the trees that
excluded it. Sample membership is derived from the row's key, so nothing is stored, joined or shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.models import trees
from oddsmith.models.forest import Forest, bootstrap_salt, times_drawn
from oddsmith.models.prediction import to_arrow_array
from oddsmith.operators.blocks import Block, RowBlocks
from oddsmith.operators.frames import feature_constant_sql
from oddsmith.session import ship_package

# A feature is informative if permuting it increases the error by more than this many standard errors.
SIGNIFICANCE_THRESHOLD = 3


@dataclass(frozen=True)
class OutOfBag:
    """OOB evaluator for a forest fitted on a full dataset. ``inputs``, ``key`` and ``seed`` must match its learner."""

    model: Forest
    inputs: Sequence[str]
    key: str
    seed: int = 0

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add ``voters``, the row's OOB tree count, and ``p_bad``, their mean prediction (null if there are none)."""

        def predict_oob(block: Block) -> pa.Array:
            oob_counts, probabilities = self._votes(block)
            p_bad = pa.array(probabilities[0], mask=oob_counts == 0)
            return pa.StructArray.from_arrays(
                [pa.array(oob_counts), p_bad], ["voters", "p_bad"]
            )

        predictions = self._apply(rows, predict_oob, "voters int, p_bad double")
        return rows.withColumns(
            {name: predictions[name] for name in ("voters", "p_bad")}
        )

    def importances(self, rows: DataFrame) -> DataFrame:
        """Return permutation importance per ``feature``: ``error_rise``, ``standard_error`` and ``is_informative``.

        The loss is squared error with the forest's class weight. The result also includes ``impurity_share``,
        which is computed on in-bag rows and therefore also rewards high-cardinality noise.

        Each row gets a value sampled from the feature's distribution over all rows. This has the effect of
        permuting the column, but needs only two scans for any number of features and does not shuffle the rows.
        """
        cuts = self.model.cuts

        def count_by_bin(block: Block) -> np.ndarray:
            return np.bincount(
                (cuts.cells(block.x) + cuts.starts[:-1, None]).ravel(),
                minlength=cuts.starts[-1],
            )

        bin_counts = np.split(
            RowBlocks.of(rows, self.inputs).total(count_by_bin), cuts.starts[1:-1]
        )

        def compute_error_deltas(block: Block) -> pa.Array:
            _, probabilities = self._votes(
                block, self.scrambled_cells(block, bin_counts)
            )
            errors = (1 + (self.model.bad_weight - 1) * block.y) * (
                probabilities - block.y
            ) ** 2
            return to_arrow_array((errors[1:] - errors[0]).T)

        deltas_df = rows.select(
            F.posexplode(
                self._apply(rows, compute_error_deltas, "array<double>")
            ).alias("feature_no", "rise")
        )
        summary_df = deltas_df.groupBy("feature_no").agg(
            F.expr("avg(rise) AS error_rise"),
            F.expr("stddev_pop(rise) / sqrt(count(*)) AS standard_error"),
        )
        return summary_df.selectExpr(
            f"{feature_constant_sql(self.inputs)} AS feature",
            "error_rise",
            "standard_error",
            f"error_rise > {SIGNIFICANCE_THRESHOLD} * standard_error AS is_informative",
            f"{feature_constant_sql(self.model.importances())} AS impurity_share",
        )

    def scrambled_cells(
        self, block: Block, bin_counts: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Sample a bin per feature and row, weighted by ``bin_counts``, the full table's row count per bin."""
        salts = (
            np.random.default_rng([self.seed, len(self.model.trees)])
            .integers(2**63, size=len(bin_counts))
            .tolist()
        )
        return [
            counts.cumsum().searchsorted(block.uniform(salt) * counts.sum(), "right")
            for counts, salt in zip(bin_counts, salts)
        ]

    def _votes(
        self, block: Block, permuted_bins: Sequence[np.ndarray] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's OOB tree count and mean predictions: the baseline, then one per permuted feature."""
        bins = self.model.cuts.cells(block.x)
        oob_counts = np.zeros(len(block.y), dtype=np.int32)
        baseline = np.zeros(len(block.y))
        deltas = np.zeros((len(permuted_bins), len(block.y)))
        permuted_matrix = np.array(permuted_bins, dtype=np.uint8)
        for tree_no, tree in enumerate(self.model.trees):
            oob_rows = np.flatnonzero(
                times_drawn(block, bootstrap_salt(self.seed, tree_no)) == 0
            )
            bad_rates = self.model.bad_shares(tree)
            predictions = bad_rates.take(trees.descend(tree, bins, oob_rows))
            oob_counts[oob_rows] += 1
            baseline[oob_rows] += predictions
            if len(permuted_matrix):
                feature_idx, oob_idx, leaf = _find_rerouted_leaves(
                    tree, bins, permuted_matrix, oob_rows
                )
                deltas.ravel()[
                    feature_idx * len(block.y) + oob_rows.take(oob_idx)
                ] += bad_rates.take(leaf) - predictions.take(oob_idx)
        return oob_counts, np.vstack([baseline, baseline + deltas]) / np.maximum(
            oob_counts, 1
        )

    def _apply(
        self, rows: DataFrame, score_block: Callable[[Block], pa.Array], ddl: str
    ) -> Column:
        ship_package(rows.sparkSession)

        @F.arrow_udf(ddl)
        def score_batch(*columns: pa.Array) -> pa.Array:
            y, key_hash, *values = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            return score_block(
                Block(
                    np.column_stack(values),
                    y,
                    np.zeros_like(y),
                    key_hash.view(np.uint64),
                )
            )

        feature_columns = (F.expr(f"double({sql.quote(name)})") for name in self.inputs)
        return score_batch("is_bad", F.xxhash64(sql.quote(self.key)), *feature_columns)


def _find_rerouted_leaves(
    tree: np.ndarray, bins: np.ndarray, permuted_bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the feature index, index in ``rows`` and new leaf wherever permuting one feature changes a row's leaf.

    Rows traverse the tree once. An alternate path starts at the first split where the permuted bin takes the other branch.
    """
    left, shift, feature_idx = (
        np.ascontiguousarray(tree[field])
        for field in ("left", "missing_right", "input")
    )
    cut, num_rows = tree["cut"] - shift, bins.shape[1]
    nodes = np.zeros(len(rows), dtype=np.intp)
    has_diverged = np.zeros(bins.size, dtype=bool)
    permuted_features = positions = alt_nodes = np.zeros(0, dtype=np.intp)
    for _ in range(tree["level"][-1]):
        split_features = feature_idx.take(alt_nodes)
        flat_idx = split_features * num_rows + rows.take(positions)
        bin_idx = np.where(
            split_features == permuted_features,
            permuted_bins.take(flat_idx),
            bins.take(flat_idx),
        )
        alt_nodes = left.take(alt_nodes) + (
            bin_idx - shift.take(alt_nodes) > cut.take(alt_nodes)
        )

        split_features, node_shift, node_cut, child = (
            feature_idx.take(nodes),
            shift.take(nodes),
            cut.take(nodes),
            left.take(nodes),
        )
        flat_idx = split_features * num_rows + rows
        right, permuted_right = (
            matrix.take(flat_idx) - node_shift > node_cut
            for matrix in (bins, permuted_bins)
        )
        diverging = np.flatnonzero(
            (right != permuted_right) & ~has_diverged.take(flat_idx)
        )
        has_diverged[flat_idx.take(diverging)] = True
        permuted_features = np.append(permuted_features, split_features.take(diverging))
        positions = np.append(positions, diverging)
        nodes = child + right
        alt_nodes = np.append(
            alt_nodes, child.take(diverging) + permuted_right.take(diverging)
        )
    return np.array([permuted_features, positions, alt_nodes])
