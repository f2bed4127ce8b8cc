"""Exact order statistics without sorting the data.

Spark's exact ``percentile`` holds every distinct value of a column in one task. Here an initial scan
counts the values in coarse, roughly logarithmic buckets. Each subsequent scan splits only the buckets
that are still needed into about 1,000 smaller ones, until they hold a single distinct value. Only counts
are shuffled, and all columns share every scan.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql

# The 16th root compresses the range nearly as much as a logarithm and is much cheaper to compute.
COARSE_BUCKET_SQL = (
    "signum(value) * least(512 * sqrt(sqrt(sqrt(sqrt(abs(double(value)))))), 50000)"
)
SUBDIVISIONS = 1_024


class Run(NamedTuple):
    """Summary of consecutive rows in a sorted column. ``moments`` holds their mean and variance, if requested."""

    smallest: float
    largest: float
    rows: int
    moments: tuple[float, ...] = ()


class SortedValues:
    """A column's non-null values as runs in ascending order. Fully refined runs hold a single distinct value."""

    def __init__(self, runs: Iterable[Run]):
        self.runs = sorted(runs)
        self._ends = list(accumulate(run.rows for run in self.runs))
        self.n = self._ends[-1] if self.runs else 0

    def run_at(self, rank: int) -> Run:
        """Return the run containing the zero-based ``rank``."""
        return self.runs[bisect_right(self._ends, rank)]

    def at(self, rank: int) -> float:
        """Return the value at ``rank``. Its run must have been refined to a single value."""
        smallest, largest, *_ = self.run_at(rank)
        if smallest != largest:
            raise ValueError(f"rank {rank} was not asked for")
        return smallest

    def below(self, rank: int) -> float:
        """Return the largest value less than the one at ``rank``, or the minimum if there is none."""
        return self.runs[max(bisect_right(self._ends, rank) - 1, 0)].largest

    def above(self, rank: int) -> float:
        """Return the smallest value greater than the one at ``rank``, or the maximum if there is none."""
        return self.runs[
            min(bisect_right(self._ends, rank) + 1, len(self.runs) - 1)
        ].smallest

    def ranks_around(self, fraction: float) -> tuple[int, int]:
        """Return the ranks on either side of position ``fraction * (n - 1)``."""
        return math.floor(fraction * (self.n - 1)), math.ceil(fraction * (self.n - 1))

    def quantile(self, fraction: float) -> float | None:
        """Compute a quantile by linear interpolation between the values at :meth:`ranks_around`."""
        if self.n == 0:
            return None
        low, high = map(self.at, self.ranks_around(fraction))
        return min(low + (high - low) * (fraction * (self.n - 1) % 1), high)


def sorted_values(
    df: DataFrame,
    exprs: Sequence[str],
    select_runs: Callable[[int, SortedValues], Iterable[Run]],
    fineness: int = 1,
) -> list[SortedValues]:
    """Summarise numeric SQL expressions of the same type. Values must not be NaN or infinite.

    ``select_runs`` takes an expression's index and its current summary, and returns the runs to refine.
    Scanning stops when every selected run holds a single distinct value. The initial buckets have a
    relative width of about 2%, divided by ``fineness``.
    """
    initial_runs = _collect_runs(
        _unpivot_values(df, exprs),
        len(exprs),
        f"bigint({fineness} * {COARSE_BUCKET_SQL})",
    )
    return _refine(df, exprs, select_runs, initial_runs)


def _refine(
    df: DataFrame,
    exprs: Sequence[str],
    select_runs: Callable[[int, SortedValues], Iterable[Run]],
    initial_runs: list[list[Run]],
) -> list[SortedValues]:
    columns = [SortedValues(runs) for runs in initial_runs]
    while True:
        selected_runs = {
            (i, run)
            for i, column in enumerate(columns)
            if column.n
            for run in select_runs(i, column)
        }
        runs_to_split = sorted(
            (i, run) for i, run in selected_runs if run.smallest < run.largest
        )
        if not runs_to_split:
            return columns
        subruns = dict(zip(runs_to_split, _subdivide(df, exprs, runs_to_split)))
        columns = [
            SortedValues(
                subrun for run in column.runs for subrun in subruns.get((i, run), [run])
            )
            for i, column in enumerate(columns)
        ]


def quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact interpolated quantiles for each column, ignoring missing values."""
    summaries = sorted_values(
        df,
        [sql.as_number(df, column) for column in columns],
        partial(_runs_around, fractions),
    )
    return {
        column: [summary.quantile(fraction) for fraction in fractions]
        for column, summary in zip(columns, summaries)
    }


def summarize_columns(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> Iterator[tuple]:
    """Yield each column's count, mean, sample standard deviation, minimum, exact quantiles and maximum.

    All statistics come from the scans that compute the quantiles.
    """
    exprs = [sql.as_number(df, column) for column in columns]
    initial_runs = _collect_runs(
        _unpivot_values(df, exprs),
        len(exprs),
        f"bigint({COARSE_BUCKET_SQL})",
        F.avg("value"),
        F.var_pop("value"),
    )
    for runs, summary in zip(
        initial_runs, _refine(df, exprs, partial(_runs_around, fractions), initial_runs)
    ):
        if not runs:
            yield 0, *[None] * (4 + len(fractions))
            continue
        mean = (
            math.fsum(row_count * run_mean for *_, row_count, (run_mean, _) in runs)
            / summary.n
        )
        sum_of_squares = math.fsum(
            row_count * (variance + (run_mean - mean) ** 2)
            for *_, row_count, (run_mean, variance) in runs
        )
        stddev = math.sqrt(sum_of_squares / (summary.n - 1)) if summary.n > 1 else None
        yield summary.n, mean, stddev, summary.runs[0].smallest, *map(
            summary.quantile, fractions
        ), summary.runs[-1].largest


def _runs_around(fractions: Sequence[float], _: int, column: SortedValues) -> list[Run]:
    return [
        column.run_at(rank)
        for fraction in fractions
        for rank in column.ranks_around(fraction)
    ]


def _subdivide(
    df: DataFrame, exprs: Sequence[str], runs: Sequence[tuple[int, Run]]
) -> list[list[Run]]:
    """Split each run into at most :data:`SUBDIVISIONS` equal-width buckets, or by value if it has few rows."""

    def lookup_sql(constants: Iterable[float]) -> str:
        return f"{sql.array(map(sql.literal, constants))}[item]"

    start = lookup_sql(run.smallest for _, run in runs)
    width = lookup_sql(run.largest - run.smallest for _, run in runs)
    num_buckets = lookup_sql(
        float(SUBDIVISIONS if run.rows > SUBDIVISIONS else 2**52) for _, run in runs
    )
    return _collect_runs(
        _unpivot_values_in_runs(df, exprs, runs),
        len(runs),
        f"bigint((value - {start}) / {width} * {num_buckets})",
    )


def _unpivot_values(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Unpivot the expressions to one row per non-null ``value``, with the expression index as ``item``."""
    return df.selectExpr(f"posexplode({sql.array(exprs)}) AS (item, value)").filter(
        "value IS NOT NULL"
    )


def _unpivot_values_in_runs(
    df: DataFrame, exprs: Sequence[str], runs: Sequence[tuple[int, Run]]
) -> DataFrame:
    """Unpivot each ``value`` that falls in one of its expression's sorted ``runs``, with the run index as ``item``.

    The run is found by binary search, so each row is exploded once per expression rather than once per run.
    """

    def binary_search_sql(run_indices: Sequence[int]) -> str:
        mid = len(run_indices) // 2
        i, (smallest, largest, *_) = runs[run_indices[mid]]
        if mid:
            return f"if(_value_{i} < {sql.literal(smallest)}, {binary_search_sql(run_indices[:mid])}, {binary_search_sql(run_indices[mid:])})"
        return f"if(_value_{i} BETWEEN {sql.literal(smallest)} AND {sql.literal(largest)}, {run_indices[0]}, NULL)"

    run_indices_by_expr = {
        i: list(run_indices)
        for i, run_indices in groupby(
            range(len(runs)), lambda run_idx: runs[run_idx][0]
        )
    }
    structs = (
        f"struct({binary_search_sql(run_indices)} AS item, _value_{i} AS value)"
        for i, run_indices in run_indices_by_expr.items()
    )
    values_df = df.selectExpr(
        *(f"{exprs[i]} AS _value_{i}" for i in run_indices_by_expr)
    )
    return values_df.selectExpr(f"inline({sql.array(structs)})").filter(
        "item IS NOT NULL"
    )


def _collect_runs(
    values_df: DataFrame, num_items: int, bucket_sql: str, *moments: Column
) -> list[list[Run]]:
    """Aggregate and collect the runs of each ``item``. ``bucket_sql`` must be non-decreasing in ``value``."""
    grouped = values_df.groupBy("item", F.expr(bucket_sql).alias("piece"))
    stats_df = grouped.agg(F.min("value"), F.max("value"), F.count("*"), *moments)
    runs = [[] for _ in range(num_items)]
    for item, *stats in zip(*stats_df.drop("piece").toArrow().to_pydict().values()):
        runs[item].append(Run(*stats[:3], tuple(stats[3:])))
    return runs
