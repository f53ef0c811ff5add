"""The consumption model: per-site metered MWh predicted from certificate features.

The fitted bundle is an MLlib ``PipelineModel``: a ``SQLTransformer`` holding
the feature list, the training means (imputation) and population deviations
(scaling) as literals, a ``VectorAssembler`` and an ordinary least-squares
``LinearRegressionModel``. Saving and loading it is MLlib's own format, and
scoring is a projection that never refits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wattlake.functions.numbers import DECIMAL_TEXT, coerce_numeric, nan_to_null
from wattlake.operators.features import Scaling, fit_scaling, fit_weighted_scaling

FEATURES_COL = "_model_features"
PREDICTION_COL = "predicted_mwh"


def _double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def _num_sql(col: str) -> str:
    pattern = DECIMAL_TEXT.replace("\\", "\\\\")  # as an SQL literal
    return f"(CASE WHEN `{col}` RLIKE '{pattern}' THEN TRY_CAST(TRIM(`{col}`) AS DOUBLE) END)"


def scaling_statement(scaling: Scaling, prefix: str = "_z_") -> str:
    """SQL that reads each text feature as a number, imputes the training mean
    and standardises with the training deviation (0 for a constant feature)."""
    parts = []
    for f, mean, std in zip(scaling.features, scaling.means, scaling.stds):
        if std == 0.0:
            expr = "CAST(0.0 AS DOUBLE)"
        else:
            expr = f"((COALESCE({_num_sql(f)}, {_double(mean)}) - {_double(mean)}) / {_double(std)})"
        parts.append(f"{expr} AS `{prefix}{f}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def training_rows(df: DataFrame, label: str) -> DataFrame:
    """Rows with a known label (NaN counts as missing)."""
    return df.withColumn("_label", nan_to_null(F.col(label))).filter(F.col("_label").isNotNull())


def weighted_rows(df: DataFrame, label: str) -> DataFrame:
    """``training_rows`` with a ``weight`` and a ``spread``: a row may stand for many that
    differ in their label alone, as their number, mean label and squared deviations from it."""
    plain = {c: F.lit(value) for c, value in (("weight", 1), ("spread", 0.0)) if c not in df.columns}
    return training_rows(df.withColumns(plain), label)


def fit_consumption_model(df: DataFrame, features: Sequence[str], label: str,
                          prefix: str = "_z_", regression=None) -> PipelineModel:
    """Fit the bundle on rows with a label: mean imputation and population
    standardisation fitted on those rows, then least squares with intercept.

    ``regression`` replaces the least-squares stage with any MLlib regressor
    reading ``_model_features`` and ``_label`` and writing ``predicted_mwh``.
    """
    train = training_rows(df, label).select(*features, "_label").persist(
        StorageLevel.MEMORY_AND_DISK)
    numeric = train.select(*[coerce_numeric(f).alias(f) for f in features])
    scaling = fit_scaling(numeric, features)
    scaler = SQLTransformer(statement=scaling_statement(scaling, prefix))
    assembler = VectorAssembler(inputCols=[f"{prefix}{f}" for f in features], outputCol=FEATURES_COL)
    regression = regression or LinearRegression(
        featuresCol=FEATURES_COL, labelCol="_label", predictionCol=PREDICTION_COL, regParam=0.0,
        elasticNetParam=0.0, standardization=False, fitIntercept=True, solver="normal")
    model = Pipeline(stages=[scaler, assembler, regression]).fit(train)
    train.unpersist()
    return model


def model_features(model: PipelineModel, prefix: str = "_z_") -> list[str]:
    return [c[len(prefix):] for c in model.stages[1].getInputCols()]


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per feature with its coefficient on the standardised scale, plus
    the intercept (for a linear final stage)."""
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(model_features(model), lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Score rows: predicted yearly kWh per site (1000 x the predicted MWh)."""
    scored = model.transform(df).withColumn("predicted_kwh", F.col(PREDICTION_COL) * F.lit(1000.0))
    cols = list(keep) if keep is not None else list(df.columns)
    return scored.select(*[F.col(f"`{c}`") for c in cols], "predicted_kwh")


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


MIXED_COL = "_mixed_features"


def mixed_features(train: DataFrame, features: Sequence[str], categories: Sequence[str]) -> list:
    """Pipeline stages that turn numbers and categories alike into one vector.

    Numbers are imputed and standardised with the means and deviations of ``train``.
    Categories are hashed, so those that ``train`` lacks, and missing ones, need no
    table of known values.
    """
    scaling = fit_weighted_scaling(train.select("weight", *[coerce_numeric(f).alias(f) for f in features]), features, "weight")
    numbers = [f"_z_{f}" for f in features]
    return [SQLTransformer(statement=scaling_statement(scaling)),
            FeatureHasher(inputCols=[*numbers, *categories], categoricalCols=list(categories),
                          numFeatures=1 << 10, outputCol=MIXED_COL)]


def mean_model(spark: SparkSession, train: DataFrame) -> PipelineModel:
    """A model that always predicts the mean label of ``train``."""
    mean = train.agg(F.sum(F.col("_label") * F.col("weight")) / F.sum("weight")).first()[0]
    return PipelineModel([SQLTransformer(statement=f"SELECT *, {_double(mean)} AS {PREDICTION_COL} FROM __THIS__")])


def _kept_deviation(train: DataFrame) -> float:
    """The deviation of the mean labels as a share of that of all labels. MLlib divides the
    penalty of a linear model by the deviation of the labels it is given."""
    mean = train.agg(F.sum(F.col("_label") * F.col("weight")) / F.sum("weight")).first()[0]
    between, within = train.agg(F.sum((F.col("_label") - F.lit(mean)) ** 2 * F.col("weight")), F.sum("spread")).first()
    return math.sqrt(between / (between + within)) if between else 1.0


def candidate_models(train: DataFrame, features: Sequence[str], categories: Sequence[str]) -> dict[str, PipelineModel]:
    """A mean, a linear model and boosted trees, each fitted on the ``weighted_rows`` ``train``."""
    stages = mixed_features(train, features, categories)
    columns = dict(featuresCol=MIXED_COL, labelCol="_label", predictionCol=PREDICTION_COL, weightCol="weight")
    kinds = {"linear": LinearRegression(regParam=0.1 * _kept_deviation(train), **columns),
             "boosted_trees": GBTRegressor(maxIter=20, maxDepth=4, seed=1, **columns)}
    return {"mean": mean_model(train.sparkSession, train)} | {
        name: Pipeline(stages=[*stages, kind]).fit(train) for name, kind in kinds.items()}


def root_mean_square_error(model: PipelineModel, rows: DataFrame) -> float | None:
    """The error in kWh over the labelled ``rows`` (labels in MWh), folded ones included."""
    if "weight" not in rows.columns:
        rows = rows.withColumns({"weight": F.lit(1), "spread": F.lit(0.0)})
    squares = (F.col(PREDICTION_COL) - F.col("_label")) ** 2 * F.col("weight") + F.col("spread")
    return model.transform(rows).agg(1000 * F.sqrt(F.try_divide(F.sum(squares), F.sum("weight")))).first()[0]
