"""Logistic regression that returns the fitted model as a column expression.

MLlib's ``transform`` serializes the model for the executors along with its training summary, which references the
SparkSession. A session is no longer serializable once it has used an ``Observation``, as publishing to Kafka does.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model on ``train_df`` and return an expression for the probability that ``label_col`` is true or 1.

    The expression can be applied to any DataFrame that contains ``feature_cols``.
    """
    labelled = train_df.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5).fit(assembled)
    terms = (
        col(name) * weight
        for name, weight in zip(feature_cols, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
