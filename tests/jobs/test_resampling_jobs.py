import math

import numpy as np
import pandas as pd
import pytest

from oddsmith.plans import resampling
from oddsmith.sources.columns import CREDIT_FEATURES, NUMERIC_FEATURES
from tests.helpers import brute_force_neighbours, encode_rows, within_binomial_tolerance

NUMERIC_COLUMNS = list(NUMERIC_FEATURES)


@pytest.fixture(scope="module")
def points(applications):
    """Return an ID-to-feature-vector map per class (good, bad), excluding rows with null numeric features."""
    complete = applications.dropna(subset=NUMERIC_COLUMNS)
    return [
        dict(zip(group.app_id, group[NUMERIC_COLUMNS].to_numpy(float)))
        for _, group in complete.groupby("is_bad")
    ]


def find_neighbour_ids(queries, targets, k):
    return {
        query_id: [target_id for target_id, _ in neighbours]
        for query_id, neighbours in brute_force_neighbours(queries, targets, k).items()
    }


def assert_interpolated(synthetic, points):
    base, neighbour = (
        np.array([points[i] for i in ids])
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    np.testing.assert_allclose(
        synthetic[NUMERIC_COLUMNS],
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
    )


def assert_uniform(gaps, upper=1.0):
    assert gaps.between(0, upper, inclusive="left").all()
    assert abs(gaps.mean() - upper / 2) <= 5 * upper / math.sqrt(12 * len(gaps))


def test_stratified_split_holds_out_unbiased_20_percent(spark, data_dir, applications):
    rows = (
        resampling.stratified_split(spark, data_dir)
        .toPandas()
        .merge(applications, validate="1:1")
    )
    assert len(rows) == len(applications)
    for _, group in rows.groupby("is_bad"):
        assert (group.split == "test").sum() == round(len(group) / 5)
    for group_keys in (pd.qcut(rows.app_id, 4, labels=False), rows.status_account):
        assert all(
            within_binomial_tolerance((group.split == "test").sum(), len(group), 0.2)
            for _, group in rows.groupby(group_keys)
        )


@pytest.mark.parametrize(
    "job, drawn_class",
    [(resampling.random_undersample, 0), (resampling.random_oversample, 1)],
)
def test_random_samples_are_balanced_and_unbiased(
    run_job, applications, job, drawn_class
):
    result, read_output = run_job(job)
    assert sorted(result.app_id) == list(applications.app_id)
    resampled = result[result.is_bad == drawn_class]
    unchanged = result[result.is_bad != drawn_class]
    assert set(unchanged.copies) == {1} and resampled.copies.sum() == len(unchanged)
    draw_counts = resampled.sort_values("app_id").copies.to_numpy() - drawn_class
    assert draw_counts.min() == 0 and draw_counts.max() > 1
    assert all(
        within_binomial_tolerance(chunk.sum(), draw_counts.sum(), 0.25)
        for chunk in np.array_split(draw_counts, 4)
    )
    sample = read_output("sample")
    assert (
        sample.app_id.value_counts().to_dict()
        == result[result.copies > 0].set_index("app_id").copies.to_dict()
    )
    assert set(CREDIT_FEATURES) <= set(sample)


def test_easy_ensemble(run_job, applications):
    result, read_output = run_job(resampling.easy_ensemble_subsets)
    good_ids, bad_ids = (group.app_id for _, group in applications.groupby("is_bad"))
    assert set(result.subset_no) == set(
        range(1, math.ceil(len(good_ids) / len(bad_ids)) + 1)
    )
    for (_, label), group in result.groupby(["subset_no", "is_bad"]):
        assert sorted(group.slot) == list(range(1, len(bad_ids) + 1))
        if label:
            assert sorted(group.app_id) == list(bad_ids)
        else:
            assert group.app_id.isin(good_ids).all() and within_binomial_tolerance(
                (group.app_id <= good_ids.median()).sum(), len(group), 0.5
            )
    assert set(NUMERIC_COLUMNS) <= set(read_output("subsets"))


def test_balance_cascade(spark, data_dir, points):
    good, bad = points
    result = resampling.balance_cascade_subsets(spark, data_dir).toPandas()
    remaining_ids = set(good)
    for subset_no, subset in result.groupby("subset_no"):
        sampled = subset[subset.is_bad == 0]
        assert (
            sorted(subset[subset.is_bad == 1].app_id) == sorted(bad)
            and not subset[subset.is_bad == 1].retired.any()
        )
        assert (
            sampled.app_id.nunique() == len(sampled) == len(bad)
            and set(sampled.app_id) <= remaining_ids
        )
        assert subset_no > 1 or 0.45 <= sampled.retired.mean() <= 0.95
        remaining_ids -= set(sampled[sampled.retired].app_id)
    assert len(remaining_ids) < len(bad)


def test_smote(run_job, points):
    good, bad = points
    result, read_output = run_job(resampling.smote_rows)
    assert sorted(result.synthetic_no) == list(range(1, len(good) - len(bad) + 1))
    neighbours = find_neighbour_ids(bad, bad, 5)
    ranks = pd.Series(
        [
            neighbours[base_id].index(neighbour_id)
            for base_id, neighbour_id in zip(result.base_id, result.neighbour_id)
        ]
    )
    assert all(
        within_binomial_tolerance((ranks == rank).sum(), len(result), 0.2)
        for rank in range(5)
    )
    assert all(
        within_binomial_tolerance(result.base_id.isin(ids).sum(), len(result), 0.25)
        for ids in np.array_split(sorted(bad), 4)
    )
    assert_uniform(result.gap)
    assert_interpolated(result, bad)
    assert list(read_output("balanced").is_bad.value_counts()) == [len(good)] * 2


def test_borderline_smote(run_job, points):
    good, bad = points
    result, read_output = run_job(resampling.borderline_smote_rows)
    borderline_ids = {
        app_id
        for app_id, ids in find_neighbour_ids(bad, good | bad, 10).items()
        if 5 <= len(good.keys() & ids) <= 9
    }
    bad_neighbours = find_neighbour_ids(bad, bad, 5)
    good_neighbours = find_neighbour_ids(bad, good, 5)
    for kind, group in result.groupby("kind"):
        assert sorted(group.synthetic_no) == list(range(1, len(good) - len(bad) + 1))
        assert set(
            group.base_id
        ) <= borderline_ids and group.base_id.nunique() > 0.8 * len(borderline_ids)
        assert all(
            neighbour_id in bad_neighbours[base_id] + good_neighbours[base_id]
            for base_id, neighbour_id in zip(group.base_id, group.neighbour_id)
        )
        has_good_neighbour = group.neighbour_id.isin(good)
        assert has_good_neighbour.any() == (kind == 2)
        assert_uniform(group.gap[~has_good_neighbour])
        assert (
            list(read_output(f"balanced_kind_{kind}").is_bad.value_counts())
            == [len(good)] * 2
        )
    assert_uniform(result.gap[result.neighbour_id.isin(good)], 0.5)
    assert_interpolated(result, good | bad)


def test_partial_smote(spark, data_dir, db, loans):
    x = encode_rows(db, loans, "loan")
    vectors = dict(zip(loans.loan_id[x.index], x.to_numpy()))
    result = resampling.partial_smote_loans(spark, data_dir).toPandas()
    originals = result[result.synthetic_no == 0]
    synthetic = result[result.origin == "synthetic"]
    assert sorted(originals.loan_id) == sorted(vectors) and originals[
        ["neighbour_id", "gap"]
    ].isna().all(axis=None)
    np.testing.assert_array_equal(
        list(originals.coords), [vectors[i] for i in originals.loan_id]
    )
    sampled, bad = (
        {i: vectors[i] for i in originals.loan_id[originals.origin == origin]}
        for origin in ("drawn", "bad")
    )
    good_count = len(vectors) - len(bad)
    assert within_binomial_tolerance(
        len(sampled), good_count, 1 - (1 - 1 / good_count) ** 20_000
    )
    assert sorted(synthetic.synthetic_no) == list(
        range(1, len(sampled) // 2 - len(bad) + 1)
    )
    neighbours = find_neighbour_ids(bad, sampled | bad, 10)
    bad_neighbours = find_neighbour_ids(bad, bad, 5)
    for row in synthetic.itertuples():
        assert (
            5 <= len(sampled.keys() & neighbours[row.loan_id]) <= 9
            and row.neighbour_id in bad_neighbours[row.loan_id]
        )
        np.testing.assert_allclose(
            row.coords,
            bad[row.loan_id] + row.gap * (bad[row.neighbour_id] - bad[row.loan_id]),
        )


def test_approximate_nearest_neighbours_meet_recall_threshold(
    spark, data_dir, db, loans
):
    x = encode_rows(db, loans, "loan")
    vectors = dict(zip(loans.loan_id[x.index], x.to_numpy()))
    result = (
        resampling.approx_nearest_neighbours(spark, data_dir)
        .toPandas()
        .sort_values(["loan_id", "neighbour_no"])
    )
    assert list(result.neighbour_no) == [1, 2, 3, 4, 5] * len(vectors)
    assert (
        not result.duplicated(["loan_id", "neighbour_id"]).any()
        and (result.loan_id != result.neighbour_id).all()
    )
    assert result.groupby("loan_id").distance.is_monotonic_increasing.all()
    exact_distances = [
        np.linalg.norm(vectors[a] - vectors[b])
        for a, b in zip(result.loan_id, result.neighbour_id)
    ]
    np.testing.assert_allclose(result.distance, exact_distances, atol=1e-12)
    queries = dict(list(vectors.items())[:: max(len(vectors) // 1000, 1)])
    kth_distance = result.loan_id.map(
        {
            loan_id: neighbours[-1][1]
            for loan_id, neighbours in brute_force_neighbours(
                queries, vectors, 5
            ).items()
        }
    ).dropna()
    assert (result.distance[kth_distance.index] <= kth_distance + 1e-9).mean() >= 0.92


def test_resampling_study_reports_class_counts_and_pca_for_every_sampler(
    run_job, points
):
    good_count, bad_count = map(len, points)
    result, read_output = run_job(resampling.resampling_study)
    assert not result.duplicated(
        ["method", "subset_no", "app_id", "copy_no", "synthetic_no"]
    ).any()
    sizes = (
        read_output("summary")
        .query("subset_no == 1")
        .pivot(index="method", columns="is_bad", values="n")
    )
    assert len(sizes) == 13 and list(sizes.loc["original"]) == [good_count, bad_count]
    assert (
        sizes.loc[
            [
                "random_under",
                "near_miss_1",
                "near_miss_2",
                "easy_ensemble",
                "balance_cascade",
            ]
        ]
        == bad_count
    ).all(axis=None)
    assert (
        sizes.loc[["random_over", "smote", "borderline_smote_1", "borderline_smote_2"]]
        == good_count
    ).all(axis=None)
    assert (
        sizes.loc[["tomek_links", "edited_neighbours"], 0]
        .between(bad_count, good_count - 1)
        .all()
    )
    assert set(result[result.synthetic_no == 0].groupby("app_id").pc1.nunique()) == {1}
