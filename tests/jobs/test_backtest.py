"""Compare the backtest with a single-node reference implementation that refits the model every quarter."""

import numpy as np
import pandas as pd

from oddsmith.plans.scoring import loan_scorecard_backtest
from tests.helpers import (
    auc,
    lookup_bin_values,
    compute_scorecard_scores,
    fit_newton_logistic,
    collect_sorted_rows,
)


def power(is_bad: pd.Series, risk: pd.Series) -> tuple[float, float]:
    class_cdfs = pd.crosstab(-risk, is_bad, normalize="columns").cumsum()
    return auc(is_bad, risk), (class_cdfs[1] - class_cdfs[0]).max()


def test_quarterly_metrics_match_expanding_window_reference(spark, data_dir, db, loans):
    months = pd.to_datetime(loans.issue_d, format="%b-%Y", errors="coerce")
    scored = loans.assign(
        score=compute_scorecard_scores(db, loans, "loan").clip(upper=900),
        quarter=months.dt.to_period("Q"),
    )
    scored = scored.dropna(subset=["score", "quarter"])
    query = "SELECT * FROM model_bins JOIN model_terms USING (model_name) WHERE model_name = 'loan' AND feature = term"
    bins_by_feature = db.sql(query).to_arrow_table().to_pandas().groupby("feature")
    binned = pd.DataFrame(
        {
            name: lookup_bin_values(scored[name], bins, "bin_no")
            for name, bins in bins_by_feature
        }
    )
    expected = {}

    for quarter, test in list(scored.groupby("quarter"))[1:]:
        train, woes = scored[scored.quarter < quarter], binned.copy()
        for name in binned:
            class_dist = pd.crosstab(
                binned[name][train.index], train.is_bad, normalize="columns"
            ).replace(0, 0.00001)
            woes[name] = binned[name].map(np.log(class_dist[1] / class_dist[0]))
        coefs = fit_newton_logistic(
            woes.loc[train.index].to_numpy(), train.is_bad.to_numpy(), 0.1
        )[:-1]
        risk = (woes.loc[test.index].dropna() * coefs).sum(axis=1)
        train_dist, test_dist = (
            np.maximum(np.histogram(df.score, range(300, 901, 50))[0], 1) / len(df)
            for df in (train, test)
        )
        expected[quarter.start_time.date()] = [
            *(
                len(train),
                *np.bincount(test.is_bad),
                *power(test.is_bad, -test.score),
                (train_dist - test_dist) @ np.log(train_dist / test_dist),
            ),
            *(len(test) - len(risk), *power(test.is_bad[risk.index], risk)),
        ]
    actual = collect_sorted_rows(loan_scorecard_backtest(spark, data_dir))
    assert [row[0] for row in actual] == list(expected)
    np.testing.assert_allclose(
        [row[1:] for row in actual], list(expected.values()), atol=1e-9
    )
