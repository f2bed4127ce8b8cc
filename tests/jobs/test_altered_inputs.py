"""Test the model jobs on deliberately perturbed application data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oddsmith.plans import risk_models
from oddsmith.sources.runs import LatestRun

JUNK_LEVEL_COUNT = 30_000


def write_applications(rows: pd.DataFrame, data_dir: str, out_dir) -> str:
    schema = pq.read_schema(f"{data_dir}/credit_apps.parquet")
    pq.write_table(
        pa.Table.from_pandas(rows.assign(target=rows.is_bad + 1), schema),
        out_dir / "credit_apps.parquet",
    )
    return str(out_dir)


@pytest.fixture(scope="module")
def junk_dir(applications, data_dir, tmp_path_factory):
    rows = applications.sample(
        JUNK_LEVEL_COUNT + 5_000, replace=True, random_state=0, ignore_index=True
    )
    rows.loc[: JUNK_LEVEL_COUNT - 1, "purpose"] = [
        f"junk {i}" for i in range(JUNK_LEVEL_COUNT)
    ]
    return write_applications(
        rows.assign(app_id=rows.index), data_dir, tmp_path_factory.mktemp("junk")
    )


@pytest.mark.parametrize(
    "job", [risk_models.woe_logistic_model, risk_models.linear_svm_model]
)
def test_holdout_rows_do_not_leak_into_training(
    spark, data_dir, run_job, applications, tmp_path, job
):
    result, read_output = run_job(job)
    rows = applications.merge(result[["app_id", "split"]])
    rows.loc[rows.split == "test", ["purpose", "amount", "age"]] = (
        "altered",
        10**9,
        None,
    )
    perturbed = (
        job(spark, write_applications(rows, data_dir, tmp_path), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    woe_maps = (
        LatestRun(spark, job.__name__, str(tmp_path)).table("woe_maps").toPandas()
    )
    assert sorted(woe_maps.woe) == sorted(read_output("woe_maps").woe)
    np.testing.assert_allclose(
        *(
            df[df.split == "train"].sort_values("app_id").iloc[:, 3]
            for df in (result, perturbed)
        )
    )
