"""Train, apply and persist logistic regression models on numeric features."""

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tillhouse.plans.lineage import materialize
from tillhouse.sources.store import Store, Transaction
from tillhouse.sources.tables import create_literal_df

# Floating-point sums across partitions vary slightly between runs. Rounding keeps the results reproducible.
RISK_DECIMALS = 6
_PRIOR_WEIGHT = 0.01


def fit(
    labeled_df: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a model that predicts ``label``. Low-weight prior rows allow for empty or single-class training data."""
    observed = labeled_df.select(array(*features), label.cast("double"), lit(1.0))
    schema = {"values": "array<double>", "label": "double", "weight": "double"}
    prior_rows = [
        ([0.0] * len(features), label_value, _PRIOR_WEIGHT)
        for label_value in (0.0, 1.0)
    ]
    training_df = materialize(
        create_literal_df(labeled_df.sparkSession, schema, prior_rows).union(observed)
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
    return estimator.fit(training_df.withColumn("features", array_to_vector("values")))


def with_risk(
    model: LogisticRegressionModel, df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Add a ``risk`` column with the predicted probability of the positive class."""
    scored = model.transform(
        df.withColumn("features", array_to_vector(array(*features)))
    )
    return scored.select(
        *df.columns,
        F.round(vector_to_array("probability")[1], RISK_DECIMALS).alias("risk"),
    )


def save(txn: Transaction, name: str, model: LogisticRegressionModel) -> None:
    """Write the model to a new directory, which becomes the current version when the transaction commits."""
    model_path = f"{txn.root}/{name}/{uuid.uuid4().hex}"
    model.save(model_path)
    txn.progress[name] = model_path


def load(store: Store, name: str) -> LogisticRegressionModel:
    """Load the latest model saved under ``name``."""
    return LogisticRegressionModel.load(store.progress[name])
