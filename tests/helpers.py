"""Assertion helpers and simple, unoptimised reference implementations for the tests."""

import math
from datetime import UTC, datetime

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from oddsmith.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the lender's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted((tuple(map(_to_naive_utc, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _values_match(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def auc(is_bad, risk) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (bad, good) pairs, counting ties as half."""
    is_bad = np.asarray(is_bad) == 1
    ranks = pd.Series(np.asarray(risk)).rank().to_numpy()
    num_bad, num_good = is_bad.sum(), (~is_bad).sum()
    return (ranks[is_bad].sum() - num_bad * (num_bad + 1) / 2) / (num_bad * num_good)


def fit_newton_logistic(
    x: np.ndarray, y: np.ndarray, c: float = 1.0, bad_weight: float = 1.0
) -> np.ndarray:
    """Fit an L2 logistic regression with Newton's method. Return the coefficients followed by the intercept."""
    design = np.column_stack([x, np.ones(len(y))])
    weight = c * np.where(y == 1, bad_weight, 1)
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    coefs = np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T @ (design * (weight * p * (1 - p))[:, None]) + penalty
        coefs -= np.linalg.solve(
            hessian, design.T @ (weight * (p - y)) + penalty @ coefs
        )
    return coefs


def build_baseline_features(
    rows: pd.DataFrame, numeric_cols, categorical_cols
) -> np.ndarray:
    """Build a feature matrix of standardised numeric columns and one-hot encoded categorical columns."""
    scaled = (
        (rows[list(numeric_cols)] - rows[list(numeric_cols)].mean())
        / rows[list(numeric_cols)].std()
    ).fillna(0)
    return np.column_stack(
        [scaled, *(pd.get_dummies(rows[column]) for column in categorical_cols)]
    ).astype(float)


def baseline_logistic_auc(rows: pd.DataFrame, numeric_cols, categorical_cols) -> float:
    """Return the test AUC of a logistic regression on the baseline features, as a benchmark for other models."""
    x = build_baseline_features(rows, numeric_cols, categorical_cols)
    y = rows["is_bad"].to_numpy()
    is_train = (rows["split"] == "train").to_numpy()
    return auc(
        y[~is_train], x[~is_train] @ fit_newton_logistic(x[is_train], y[is_train])[:-1]
    )


def brute_force_neighbours(
    queries: dict, targets: dict, k: int, farthest: bool = False
) -> dict:
    """Map each query ID to its k nearest or farthest (ID, distance) pairs, excluding itself; break ties by ID."""
    ids = np.array(sorted(targets))
    matrix = np.array([targets[i] for i in ids], dtype=float)
    neighbours = {}
    for query_id, point in queries.items():
        sq_distances = ((matrix - np.asarray(point)) ** 2).sum(axis=1)
        order = np.argsort(-sq_distances if farthest else sq_distances, kind="stable")[
            : k + 1
        ]
        neighbours[query_id] = [
            (int(ids[i]), math.sqrt(sq_distances[i]))
            for i in order
            if ids[i] != query_id
        ][:k]
    return neighbours


def reference_correlated_pairs(
    rows: pd.DataFrame, categorical_cols, numeric_cols, threshold: float
) -> list[tuple]:
    """Pair each one-hot column with every earlier column whose absolute correlation with it exceeds ``threshold``."""
    levels = [
        (feature, level)
        for feature in categorical_cols
        for level in sorted(rows[feature].dropna().unique())
    ]
    one_hot = np.vstack(
        [
            pd.get_dummies(rows[feature]).to_numpy(float).T
            for feature in categorical_cols
        ]
    )

    def centre_and_normalise(x: np.ndarray) -> np.ndarray:
        centred = (x - x.mean(axis=1, keepdims=True)) * (
            np.ptp(x, axis=1, keepdims=True) > 0
        )
        return centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), 1e-300
        )

    def correlate_numeric(values: np.ndarray) -> np.ndarray:
        not_null = ~np.isnan(values)
        if not not_null.any():
            return np.zeros(len(one_hot))
        counts = one_hot @ not_null
        scaled = np.zeros(len(values))
        scaled[not_null] = centre_and_normalise(
            values[None, not_null] - values[not_null][0]
        )[0]
        norms = np.sqrt(counts * (not_null.sum() - counts) / not_null.sum())
        return one_hot @ scaled / np.where(norms > 0, norms, np.inf)

    scaled = centre_and_normalise(one_hot)
    columns = [(name, None) for name in numeric_cols] + levels
    r = np.column_stack(
        [
            *(correlate_numeric(rows[name].to_numpy(float)) for name in numeric_cols),
            scaled @ scaled.T,
        ]
    )
    above_threshold = np.tril(np.abs(r) > threshold + 5e-10, len(numeric_cols) - 1)
    return [
        (*levels[i], *columns[j], float(r[i, j]))
        for i, j in zip(*above_threshold.nonzero())
    ]


def within_binomial_tolerance(count: float, trials: int, probability: float) -> bool:
    """Check whether a count is within five standard deviations of its binomial expectation."""
    return abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def lookup_bin_values(values: pd.Series, bins: pd.DataFrame, column: str) -> pd.Series:
    """Match each value to one of its feature's saved bins and return that bin's ``column``."""
    result = pd.Series(np.nan, index=values.index)
    for row in bins.itertuples():
        if row.kind == "range":
            result[(values > row.bin_low) & (values <= row.bin_up)] = getattr(
                row, column
            )
        elif row.kind == "levels":
            members = row.members if "members" in bins else [row.level]
            result[
                values.isin(
                    members if values.dtype == object else list(map(float, members))
                )
            ] = getattr(row, column)
    return result.fillna(bins[bins.kind == "missing"][column].max())


def encode_rows(
    db, rows: pd.DataFrame, model: str, column: str = "woe"
) -> pd.DataFrame:
    """Encode each feature with a saved model's bin values, dropping rows with any unbinned value."""
    bins = (
        db.sql(f"SELECT * FROM model_bins WHERE model_name = '{model}'")
        .to_arrow_table()
        .to_pandas()
    )
    return pd.DataFrame(
        {
            name: lookup_bin_values(rows[name], group, column)
            for name, group in bins.groupby("feature")
        }
    ).dropna()


def compute_scorecard_scores(db, rows: pd.DataFrame, model: str) -> pd.Series:
    """Compute each row's scorecard score from a saved model, or NaN if any value has no bin."""
    bins = (
        db.sql(f"SELECT * FROM model_bins WHERE model_name = '{model}'")
        .to_arrow_table()
        .to_pandas()
    )
    coefs = dict(
        db.sql(
            f"SELECT term, coef FROM model_terms WHERE model_name = '{model}'"
        ).fetchall()
    )
    factor = 20 / math.log(2)
    base_score = round(600 - factor * math.log(60) - factor * coefs.pop("intercept"))
    woes = {
        name: lookup_bin_values(rows[name], bins[bins.feature == name], "woe")
        for name in coefs
    }
    return base_score + sum(
        (-factor * coef * woes[name]).round() for name, coef in coefs.items()
    )


def make_labelled_rows(counts: dict) -> list[tuple]:
    """Generate (level, is_bad) rows from a mapping of level to (good, bad) counts."""
    return [
        (level, label)
        for level, pair in counts.items()
        for label in (0, 1)
        for _ in range(pair[label])
    ]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Three bins whose statistics are easy to verify by hand.
THREE_BINS = {1: (40, 5), 2: (20, 10), 3: (10, 15)}
