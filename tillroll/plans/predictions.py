"""Prediction jobs that return model output alongside held-out actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import prediction
from tillroll.operators.cleaning import get_cutoff_date
from tillroll.operators.segments import CHURN_DAYS
from tillroll.plans.inputs import read_transactions, read_shop_tables
from tillroll.plans.reporting import report
from tillroll.sources.schemas import CUSTOMERS, REVIEWS, TRANSACTIONS
from tillroll.sources.store import Store
from tillroll.sources.tables import read_table


def churn_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict churn over a 150-day holdout and compare ROC AUC with a recency-only baseline."""
    transactions = read_transactions(spark, data_dir)
    store = Store(spark, output_dir)
    predictions = prediction.predict_churn(
        transactions, get_cutoff_date(transactions, CHURN_DAYS)
    )
    published = store.publish("churn_prediction", predictions)
    metrics = prediction.area_under_roc(
        published, "churned", ["churn_probability", "recency"]
    )
    report(store, "churn_quality", metrics)
    return published


def customer_value_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each customer's spend over a 90-day holdout and return it with actual spend."""
    transactions = read_transactions(spark, data_dir)
    store = Store(spark, output_dir)
    predictions = prediction.predict_spend(
        transactions, get_cutoff_date(transactions, prediction.SPEND_HORIZON_DAYS)
    )
    published = store.publish("customer_value_forecast", predictions)
    report(
        store, "customer_value_error", prediction.evaluate_spend_predictions(published)
    )
    return published


def persona_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a persona for every known customer with a purchase and report holdout accuracy."""
    store = Store(spark, output_dir)
    predictions = prediction.predict_persona(
        *read_shop_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS)
    )
    published = store.publish("persona_prediction", predictions)
    report(store, "persona_accuracy", prediction.persona_accuracy(published))
    return published


def rating_from_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each review's rating from its text and report the error on held-out reviews."""
    store = Store(spark, output_dir)
    predictions = prediction.predict_rating(read_table(spark, data_dir, REVIEWS))
    published = store.publish("rating_from_text", predictions)
    report(store, "rating_error", prediction.rating_error(published))
    return published


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's demand over a 30-day holdout and return it with actual units sold."""
    transactions = read_transactions(spark, data_dir)
    return prediction.predict_demand(
        transactions, get_cutoff_date(transactions, prediction.DEMAND_HORIZON_DAYS)
    )
