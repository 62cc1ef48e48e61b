"""Logistic regression over named feature expressions."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywatch.operators.frames import create_literal_df, union_by_name

# L2 regularisation is roughly as strong as this many examples, so it only matters for small
# training sets. The minimum keeps the fit stable when features are collinear.
PRIOR_EXAMPLES = 10
MIN_REGULARISATION = 1e-3

# Floating-point sums depend on task order. Rounding to this many decimal places keeps scores deterministic.
PROBABILITY_PLACES = 6


def fit_classifier(
    examples: DataFrame, features: Mapping[str, str], label: str, model_path: str
) -> None:
    """Fit a model of the probability that ``label`` is 1 and save it to ``model_path``, which must not exist.

    Iteratively reweighted least squares (IRLS) converges in a few passes over the examples.
    """
    labelled = examples.selectExpr(
        f"double({label}) AS label",
        "1D AS weight",
        f"{_feature_array_expr(features)} AS values",
    )
    # Add a half-weight pseudo-example per class, so the fit is defined even if a class has no real examples.
    pseudo_examples = create_literal_df(
        examples.sparkSession,
        [(outcome, 0.5, [0.0] * len(features)) for outcome in (0, 1)],
        "label double, weight double, values array<double>",
    )
    training_df = union_by_name([labelled, pseudo_examples]).select(
        "label", "weight", array_to_vector("values").alias("features")
    )
    try:
        reg_param = max(
            PRIOR_EXAMPLES / training_df.persist().count(), MIN_REGULARISATION
        )
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=reg_param, tol=1e-4
        )
        regression.fit(training_df).save(model_path)
    finally:
        training_df.unpersist()


def with_probability(
    df: DataFrame, features: Mapping[str, str], model_path: str, output_col: str
) -> DataFrame:
    """Add the probability predicted by the model saved at ``model_path`` as ``output_col``."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    scored = model.transform(
        df.withColumn("features", array_to_vector(expr(_feature_array_expr(features))))
    )
    return scored.selectExpr(
        *df.columns, f"round(prediction, {PROBABILITY_PLACES}) AS {output_col}"
    )


def _feature_array_expr(features: Mapping[str, str]) -> str:
    return f"array({', '.join(f'double({expression})' for expression in features.values())})"
