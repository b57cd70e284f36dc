"""Expected days to close a new request, learned from closed requests with Spark ML.

Training rows are closed requests of a named agency whose created and closed dates parse, with a
non-negative duration (the time-to-close candidates, before any trim). Features are the agency,
complaint type and borough (one-hot encoded, unseen values kept in their own slot) and the
created hour, weekday and month. The model is a regularised linear regression on
log(1 + days), fitted by Spark ML across the cluster; predictions are turned back into days.
The job scores every request that is not closed yet, which is what a backlog planner needs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import days_between, is_not_closed, parse_date_text
from ticketlake.operators.dimension import with_named_agency
from ticketlake.sources.tables import read_agencies, read_store

CATEGORICAL = ("agency", "complaint_type", "borough")
NUMERIC = ("created_hour", "created_weekday", "created_month")


def model_features(rows: DataFrame) -> DataFrame:
    """Feature columns of requests: categorical values with NULL as its own value, created-time parts."""
    created = parse_date_text("created_date")
    return rows.select(
        "*",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(f"{c}_value") for c in CATEGORICAL],
        F.coalesce(F.hour(created), F.lit(0)).cast("double").alias("created_hour"),
        F.coalesce(F.dayofweek(created), F.lit(0)).cast("double").alias("created_weekday"),
        F.coalesce(F.month(created), F.lit(0)).cast("double").alias("created_month"),
    )


def training_rows(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Closed requests with a non-negative duration and a named agency, with their label."""
    days = days_between(parse_date_text("created_date"), parse_date_text("closed_date"))
    closed = fact.where(F.col("status") == "Closed")
    rows = closed.select(*CATEGORICAL, "created_date", days.alias("days_to_close")).where(F.col("days_to_close") >= 0)
    named = with_named_agency(rows, agencies).drop("agency_name")
    return model_features(named).withColumn("label", F.log1p("days_to_close"))


def fit_days_to_close(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the encoding and regression pipeline on training rows."""
    indexers = [
        StringIndexer(inputCol=f"{c}_value", outputCol=f"{c}_index", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL],
        outputCols=[f"{c}_onehot" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_onehot" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, regression]).fit(train)


def predict_days(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``expected_days_to_close`` (never negative)."""
    scored = model.transform(rows if "created_hour" in rows.columns else model_features(rows))
    return scored.withColumn("expected_days_to_close", F.greatest(F.lit(0.0), F.expm1("prediction")))


def days_to_close_model(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Expected days to close for every stored request that is not closed yet."""
    model = fit_days_to_close(training_rows(fact, agencies))
    open_rows = fact.where(is_not_closed("status")).select("unique_key", *CATEGORICAL, "status", "created_date")
    scored = predict_days(model, open_rows)
    return scored.select("unique_key", *CATEGORICAL, "status", "created_date", "expected_days_to_close")


def days_to_close_model_job(spark: SparkSession, root: str) -> DataFrame:
    return days_to_close_model(read_store(spark, root), read_agencies(spark, root))
