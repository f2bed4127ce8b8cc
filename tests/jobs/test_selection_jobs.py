import numpy as np
import pandas as pd
import pytest

from oddsmith.plans import encoding, exploration
from oddsmith.sources.columns import LOAN_CATEGORIES, LOAN_MEASURES, NUMERIC_FEATURES
from tests.helpers import encode_rows


@pytest.fixture(scope="module")
def credit(db, applications):
    x = encode_rows(db, applications, "credit")
    return list(x.columns), x.to_numpy(), applications.is_bad[x.index].to_numpy()


def test_approximate_profile_is_within_error_bounds(spark, data_dir, db):
    loans_df = db.sql("SELECT * FROM loan_book").to_arrow_table().to_pandas()
    profile = exploration.approx_numeric_profile(spark, data_dir).collect()
    assert len(profile) == 39
    for row in profile:
        values = loans_df[row.column_name].dropna()
        assert row.n == len(values)
        assert abs(row.distinct_estimate - values.nunique()) <= max(
            0.05 * values.nunique(), 1
        )
        for percentile in (5, 25, 50, 75, 95):
            value = row[f"p{percentile:02d}"]
            assert (values == value).any()
            assert (values < value).sum() <= (percentile / 100 + 0.001) * row.n + 1
            assert (values <= value).sum() >= (percentile / 100 - 0.001) * row.n - 1


def test_principal_components(run_job, applications):
    result, read_output = run_job(encoding.principal_components)
    x = applications.set_index("app_id")[list(NUMERIC_FEATURES)].dropna()
    components = np.linalg.svd(x - x.mean(), full_matrices=False).Vh[:2]
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    np.testing.assert_allclose(
        result.sort_values("app_id")[["pc1", "pc2"]],
        (x - x.mean()) @ components.T,
        atol=1e-7,
    )
    assert set(read_output("axes").feature) == set(NUMERIC_FEATURES)
