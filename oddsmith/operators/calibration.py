"""Calibration of risk scores to the observed bad rate, and calibration metrics.

Class weights and rebalancing help a model detect rare bad rows, but they inflate its ``p_bad``. Pricing
and provisioning need the true rate. Calibration uses isotonic regression (Zadrozny and Elkan, 2002),
which is non-parametric and never reverses the ranking of two rows.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.operators.frames import with_sql
from oddsmith.sources.stages import Configured, parameter

# Each reliability band spans one doubling of the odds. The outer bands cover all beyond this many doublings from 1:1.
DOUBLINGS = 10


class CalibrationModel(Configured, Model, HasInputCol, HasOutputCol):
    """Adds the calibrated bad rate for each risk score in a single projection, in batch or streaming mode.

    Interpolates linearly between knots and is constant outside their range. A missing risk score yields null.
    """

    knots = parameter("knots", "the rising risks at which the curve bends")
    rates = parameter("rates", "the bad rate at each knot")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        risk = sql.as_number(dataset, self.getInputCol())
        num_knots = len(self.getOrDefault(self.knots))
        knots, rates = (
            sql.double_array(self.getOrDefault(param))
            for param in (self.knots, self.rates)
        )
        (x0, y0), (x1, y1) = (
            (f"element_at({knots}, {knot_idx})", f"element_at({rates}, {knot_idx})")
            for knot_idx in ("greatest(_passed, 1)", f"least(_passed + 1, {num_knots})")
        )
        delta = f"if({y0} = {y1}, 0, ({y1} - {y0}) * ({risk} - {x0}) / ({x1} - {x0}))"
        # Binary search in a single aggregate(). A column per step would grow exponentially under filter pushdown.
        steps = sql.array(
            str(1 << bit) for bit in reversed(range(num_knots.bit_length()))
        )
        next_idx = f"_passed + if(try_element_at({knots}, _passed + _step) <= {risk}, _step, 0)"
        rate = f"aggregate({steps}, 0, (_passed, _step) -> {next_idx}, _passed -> least({y0} + {delta}, {y1}))"
        return with_sql(
            dataset, {self.getOutputCol(): f"if({risk} IS NULL, NULL, {rate})"}
        )


class Calibrator(Configured, Estimator, HasInputCol, HasOutputCol, HasLabelCol):
    """Fits the bad rate as a function of risk score. Use rows held out from the risk model's training data.

    Only rows with a 0/1 label and a finite score are used. Tied scores are pre-aggregated before the shuffle
    to avoid skew. MLlib then pools each score range within a task and collects only the pooled results.
    """

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(inputCol="p_bad", outputCol="p_calibrated", labelCol="is_bad")

    def _fit(self, dataset: DataFrame) -> CalibrationModel:
        risk, label = (
            sql.as_number(dataset, column)
            for column in (self.getInputCol(), self.getLabelCol())
        )
        projected = dataset.selectExpr(f"{risk} AS risk", f"{label} AS is_bad")
        valid_df = projected.filter("is_bad IN (0, 1) AND abs(risk) < double('inf')")
        rates_df = valid_df.groupBy("risk").agg(
            F.avg("is_bad").alias("rate"), F.count("*").alias("size")
        )
        model = IsotonicRegression(
            featuresCol="risk", labelCol="rate", weightCol="size"
        ).fit(rates_df)
        knots = model.boundaries.toArray().tolist()
        rates = model.predictions.toArray().tolist()
        if not knots:
            raise ValueError("there are no rows to fit on")
        return CalibrationModel(
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
            knots=knots,
            rates=rates,
        )


def reliability_table(
    df: DataFrame, prob_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total``, ``bad`` and ``expected`` bad row counts per ``by`` group and probability band.

    ``excess`` is the z-score of bad minus expected (null if all probabilities are 0 or 1), and
    ``brier`` is the mean squared error. Rows with a missing label or probability are dropped.
    """
    valid_df = df.selectExpr(
        *by, "is_bad", f"{sql.as_number(df, prob_col)} AS p"
    ).dropna(subset=["is_bad", "p"])
    odds = f"greatest(least(try_divide(p, 1 - p), power(2, {DOUBLINGS})), power(2, {-DOUBLINGS - 1}))"
    bands = valid_df.groupBy(*by, F.expr(f"floor(log2({odds})) AS band")).agg(
        F.count("*").alias("total"),
        F.sum("is_bad").alias("bad"),
        F.sum("p").alias("expected"),
        F.expr("try_divide(sum(is_bad - p), sqrt(sum(p * (1 - p)))) AS excess"),
        F.expr("avg(power(is_bad - p, 2)) AS brier"),
    )
    return bands.selectExpr(
        *by,
        f"if(band < {-DOUBLINGS}, 0, 1 / (1 + power(2, -band))) AS band_low",
        f"if(band = {DOUBLINGS}, 1, 1 / (1 + power(2, -band - 1))) AS band_up",
        *bands.columns[len(by) + 1 :],
    )


def calibration_errors(bands: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a :func:`reliability_table` into summary metrics. ``gap`` is the expected calibration error (ECE)."""
    terms = {
        "bad_rate": "bad",
        "mean_probability": "expected",
        "gap": "abs(bad - expected)",
        "brier": "brier * total",
    }
    return bands.groupBy(*by).agg(
        *(F.expr(f"sum({term}) / sum(total) AS {name}") for name, term in terms.items())
    )
