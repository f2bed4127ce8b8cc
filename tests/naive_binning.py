"""Reference implementation of supervised binning on (good, bad) counts, using exact fractions where possible."""

import math
from fractions import Fraction

import numpy as np


def total(bin_counts):
    return sum(good for good, _ in bin_counts), sum(bad for _, bad in bin_counts)


def score(method, bin_counts):
    """Return the score of the bins under the given method, or None if it is undefined."""
    total_good, total_bad = total(bin_counts)
    row_count = total_good + total_bad
    has_pure_bin = any(0 in counts for counts in bin_counts)
    if 0 in (total_good, total_bad):
        return None
    if method == "chi_square":
        cells = [
            (observed, Fraction(sum(counts) * class_total, row_count))
            for counts in bin_counts
            for observed, class_total in zip(counts, total(bin_counts))
        ]
        return sum(
            (observed - expected) ** 2 / expected for observed, expected in cells
        )
    if method == "iv":
        proportions = [(bad / total_bad, good / total_good) for good, bad in bin_counts]
        return (
            math.inf
            if has_pure_bin
            else math.fsum((b - g) * math.log(b / g) for b, g in proportions)
        )

    def entropy(counts):
        return -math.fsum(count * math.log(count / sum(counts)) for count in counts)

    return (
        None
        if has_pure_bin
        else 1 - math.fsum(map(entropy, bin_counts)) / entropy((total_good, total_bad))
    )


def search_splits(cells, rule):
    """Return the bins as (start cell, end cell) ranges from oldest to newest, and the (cut, gain) of each step."""
    bins, steps = [(0, len(cells))], []
    while len(bins) < min(rule.max_bins, len(cells) - 1):
        candidates = []
        for bin_idx, (start, end) in enumerate(bins):
            if end - start > 1:
                cut_scores = {
                    c: score(rule.method, [total(cells[start:c]), total(cells[c:end])])
                    or 0
                    for c in range(start + 1, end)
                }
                cut = max(cut_scores, key=cut_scores.get)
                new_bins = [
                    *bins[:bin_idx],
                    (cut, end),
                    *bins[bin_idx + 1 :],
                    (start, cut),
                ]
                candidates.append(
                    (
                        score(rule.method, [total(cells[a:b]) for a, b in new_bins]),
                        cut,
                        new_bins,
                    )
                )
        gain, cut, bins = max(
            candidates,
            key=lambda candidate: -math.inf if candidate[0] is None else candidate[0],
        )
        steps.append((cut, None if gain is None else round(float(gain), 4)))
        if len(bins) >= rule.min_bins:
            (_, prev_gain), (_, curr_gain) = steps[-2:]
            if None in (prev_gain, curr_gain) or prev_gain == math.inf:
                break
            if curr_gain < math.inf and round(curr_gain * 10**4) * 100 <= round(
                prev_gain * 10**4
            ) * round(100 + 100 * rule.min_gain):
                break
    return bins, steps


def group_greedily(items, is_full):
    """Group ordered (name, good, bad) items, merging any remainder into the last group."""
    groups, current = [], []
    for item in items:
        current.append(item)
        if is_full(*total([member[1:] for member in current])):
            groups, current = [*groups, current], []
    return [*groups[:-1], groups[-1] + current] if groups else [current]


def compute_numeric_bins(values, is_bad, rule):
    """Return the (bin_no, is_missing, low, up, good, bad) bin rows and the (step, cut, gain) search steps."""
    values = np.asarray(values, dtype=float)
    is_bad = np.asarray(is_bad)
    x = values[~np.isnan(values)]
    y = is_bad[~np.isnan(values)]
    rows = []
    steps = []
    if len(x):
        p05, p95 = np.percentile(x, [5, 95])
        lo = max(x[x < p05], default=x.min())
        hi = min(x[x > p95], default=x.max()) if len(set(x)) >= 30 else x.max()
        edges = [float(lo + i * ((hi - lo) / 100)) for i in range(1, 100)]
        bucket_ids = np.searchsorted(edges, x)
        buckets = [
            (i, int((y[bucket_ids == i] == 0).sum()), int(y[bucket_ids == i].sum()))
            for i in sorted(set(bucket_ids))
        ]
        groups = group_greedily(buckets, lambda good, bad: good + bad > rule.min_rows)
        cells = [total([item[1:] for item in group]) for group in groups]
        bounds = [None, *(edges[group[-1][0]] for group in groups[:-1]), None]
        bins, splits = (
            search_splits(cells, rule)
            if len(cells) > rule.min_bins
            else (
                [(i, i + 1) for i in range(len(cells))],
                [],
            )
        )
        rows = [
            (bin_no, False, bounds[a], bounds[b], *total(cells[a:b]))
            for bin_no, (a, b) in enumerate(sorted(bins), 1)
        ]
        steps = [
            (step, bounds[cut], gain) for step, (cut, gain) in enumerate(splits, 1)
        ]
    if len(x) < len(values):
        bad = int(is_bad.sum() - y.sum())
        rows.append((len(rows) + 1, True, None, None, len(values) - len(x) - bad, bad))
    return rows, steps


def group_levels(levels, is_bad, min_rows):
    counts = {}
    for level, label in zip(levels, is_bad):
        if level is not None:
            counts.setdefault(level, [0, 0])[label] += 1
    sorted_levels = sorted(
        counts,
        key=lambda level: (Fraction(counts[level][1], sum(counts[level])), level),
    )
    return (
        group_greedily(
            [(level, *counts[level]) for level in sorted_levels],
            lambda *sums: min(sums) > min_rows,
        )
        if counts
        else []
    )


def compute_categorical_bins(levels, is_bad, rule):
    """Return a (level, bin_no, dropped) row for each level."""
    groups = group_levels(levels, is_bad, rule.min_rows)
    has_nulls = None in list(levels)
    has_many_levels = sum(map(len, groups)) > 5
    cells = [total([item[1:] for item in group]) for group in groups]
    bins = (
        search_splits(cells, rule)[0]
        if has_many_levels
        else [(i, i + 1) for i in range(len(groups))]
    )
    dropped = (has_many_levels and len(groups) == 2) or len(bins) + has_nulls == 1
    rows = [
        (item[0], bin_no, dropped)
        for bin_no, (a, b) in enumerate(bins, 1)
        for group in groups[a:b]
        for item in group
    ]
    return rows + [(None, len(bins) + 1, dropped)] * has_nulls
