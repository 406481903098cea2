"""Supervised MLlib models for churn, spend, persona, product demand and review ratings.

Forecasting models train on historical snapshots, so no data after the cut-off leaks into their
features or labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    datediff,
    element_at,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    when,
    zip_with,
)

from tillroll.functions.draws import DEFAULT_SEED
from tillroll.functions.money import money_sum
from tillroll.functions.numbers import safe_divide, sum_or_zero
from tillroll.functions.text import bigrams, tokenize
from tillroll.operators.cleaning import filter_valid_dates
from tillroll.operators.sampling import held_out
from tillroll.operators.segments import CHURN_DAYS
from tillroll.sources.scratch import materialize

# Smooths the order rate so that it is not inflated for brand-new customers.
TENURE_PRIOR_DAYS = 30
SPEND_HORIZON_DAYS = 90
SPEND_TRAINING_WINDOWS = 4
MIN_SPEND_EXAMPLES = 50
DEMAND_HORIZON_DAYS = 30
DEMAND_LOOKBACKS = (1, 3, 12)
DEMAND_TRAINING_WINDOWS = 4
N_TEXT_FEATURES = 2**16
NEUTRAL_RATING = 3.0
MISSING_VALUE = -1.0


def predict_churn(
    transactions: DataFrame, cutoff: Column, horizon: int = CHURN_DAYS
) -> DataFrame:
    """Return the churn probability and actual outcome for customers who purchased by ``cutoff``.

    Logistic regression, trained on a snapshot one horizon before the cut-off, predicts no purchase
    within ``horizon`` days. Without both classes to train on, falls back to a recency-based score.
    """
    sale_date = col("sale_date")
    train_cutoff = date_sub(cutoff, horizon)
    features_df = materialize(
        filter_valid_dates(transactions)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            datediff(cutoff, F.max(when(sale_date <= cutoff, sale_date))).alias(
                "recency"
            ),
            (F.max(sale_date) <= cutoff).alias("churned"),
            _purchase_features_agg(cutoff).alias("habits"),
            _purchase_features_agg(train_cutoff).alias("replay_habits"),
            (~bool_or((sale_date > train_cutoff) & (sale_date <= cutoff)))
            .cast("double")
            .alias("label"),
        )
        .filter(isnotnull("recency"))
    )
    train_df = features_df.filter(isnotnull("replay_habits"))
    if train_df.select("label").distinct().count() < 2:
        probability = col("recency") / (col("recency") + horizon)
    else:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50)
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("replay_habits"))
        )
        features_df = model.transform(
            features_df.withColumn("features", array_to_vector("habits"))
        )
        probability = vector_to_array("probability")[1]
    return features_df.select(
        "customer_id", "recency", "churned", probability.alias("churn_probability")
    )


def predict_spend(
    transactions: DataFrame, cutoff: Column, horizon: int = SPEND_HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's spend in the ``horizon`` days after ``cutoff``.

    Also returns the actual spend for that period and the one before it.

    The prediction is the customer's lifetime spend rate times a multiplier from a Poisson
    regression on purchase features. The model trains on snapshots of the last four periods so that
    no single season dominates, and is unbiased in aggregate. With too little history the
    multiplier is 1.
    """
    days_ago = datediff(cutoff, "sale_date")
    spend = col("total_revenue")

    def sum_spend(period: int) -> Column:
        return money_sum(when(floor(days_ago / horizon) == period, spend))

    def build_snapshot(period: int) -> Column:
        """Aggregate features, baseline and next-period spend as of ``period`` periods back."""
        is_past = days_ago >= period * horizon
        tenure = F.max(days_ago) - period * horizon
        daily_spend = F.sum(when(is_past, spend)).cast("double") / (
            F.abs(tenure) + horizon
        )
        n_recent = count_if(is_past & (days_ago < (period + 1) * horizon))
        features = _purchase_features_agg(date_sub(cutoff, period * horizon))
        return struct(
            array_append(features, log1p(n_recent)).alias("habits"),
            greatest(daily_spend * horizon, lit(0.0)).alias("usual"),
            greatest(sum_spend(period - 1).cast("double"), lit(0.0)).alias("next"),
        )

    features_df = materialize(
        filter_valid_dates(transactions)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            sum_spend(0).alias("previous_spend"),
            sum_spend(-1).alias("actual_spend"),
            build_snapshot(0).dropFields("next").alias("now"),
            array(*map(build_snapshot, range(1, SPEND_TRAINING_WINDOWS + 1))).alias(
                "replays"
            ),
        )
        .filter(isnotnull("now.habits"))
    )
    train_df = features_df.select(inline("replays")).filter(col("usual") > 0)
    train_df = train_df.withColumn("label", col("next") / col("usual"))
    multiplier = lit(1.0)
    if train_df.filter(col("next") > 0).count() >= MIN_SPEND_EXAMPLES:
        estimator = GeneralizedLinearRegression(
            family="poisson", weightCol="usual", regParam=1e-4, tol=1e-3
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("habits"))
        )
        features_df = model.transform(
            features_df.withColumn("features", array_to_vector("now.habits"))
        )
        multiplier = col("prediction")
    predicted = (col("now.usual") * multiplier).alias("predicted_spend")
    return features_df.select(
        "customer_id", "previous_spend", "actual_spend", predicted
    )


def evaluate_spend_predictions(predictions: DataFrame) -> DataFrame:
    """Return the model MAE, a previous-period baseline MAE and total predicted over actual spend."""
    actual = col("actual_spend").cast("double")
    predicted = col("predicted_spend")
    return predictions.agg(
        avg(F.abs(predicted - actual)).alias("mean_error"),
        avg(F.abs(col("previous_spend") - actual)).alias("baseline_error"),
        safe_divide(F.sum(predicted), F.sum(actual)).alias("total_ratio"),
    )


def area_under_roc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC per score column: the probability that a positive outranks a negative.

    Scores are rounded to four decimal places first to keep the window partitions small.
    """
    is_positive = col(label_col)
    counts_df = (
        df.unpivot(label_col, list(score_cols), "score", "value")
        .groupBy("score", F.round("value", 4).alias("value"))
        .agg(
            count_if(is_positive).cast("double").alias("yes"),
            count_if(~is_positive).alias("no"),
        )
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy("score").orderBy("value")) - col("no") / 2
    )
    return (
        counts_df.withColumn("wins", col("yes") * negatives_below)
        .groupBy("score")
        .agg(
            safe_divide(F.sum("wins"), F.sum("yes") * F.sum("no")).alias(
                "area_under_roc"
            )
        )
    )


def predict_persona(
    transactions: DataFrame, customers: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each known buyer's persona with a decision tree on age and purchase features.

    20% of the labelled buyers are excluded from training and flagged as ``held_out``.
    """
    discount_rate = col("discount_rate")
    feature_aggs = {
        "n_orders": count("*"),
        "avg_price": avg(col("total_amount_paid").cast("double")),
        "avg_quantity": avg("quantity"),
        "avg_discount": avg(discount_rate),
        "min_discount": F.min(discount_rate),
        "max_discount": F.max(discount_rate),
        "full_price_share": avg((discount_rate == 0).cast("int")),
    }
    purchase_stats_df = transactions.groupBy("customer_id").agg(
        *[expr.alias(name) for name, expr in feature_aggs.items()]
    )
    features = [coalesce(name, lit(MISSING_VALUE)) for name in ("age", *feature_aggs)]
    is_labelled = isnotnull("persona")
    features_df = materialize(
        customers.join(purchase_stats_df, "customer_id").select(
            "customer_id",
            "persona",
            (is_labelled & held_out("customer_id", seed=seed)).alias("held_out"),
            array(*features).alias("traits"),
        )
    ).withColumn("features", array_to_vector("traits"))

    train_df = features_df.filter(is_labelled & ~col("held_out"))
    predicted = lit(None).cast("string")
    if not train_df.isEmpty():
        indexer = StringIndexer(inputCol="persona", outputCol="label")
        tree = DecisionTreeClassifier(maxDepth=5, maxBins=128, seed=seed)
        model = Pipeline(stages=[indexer, tree]).fit(train_df)
        personas = model.stages[0].labelsArray[0]
        classifier = model.stages[1]
        features_df = classifier.transform(features_df)
        predicted = get(lit(list(personas)), col("prediction").cast("int"))
    return features_df.select(
        "customer_id", "persona", "held_out", predicted.alias("predicted_persona")
    )


def persona_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the holdout accuracy of the model and of a majority-class baseline."""
    is_correct = col("persona") == col("predicted_persona")
    persona_counts_df = (
        predictions.filter("held_out")
        .groupBy("persona")
        .agg(count("*").alias("n"), count_if(is_correct).alias("n_right"))
    )
    return persona_counts_df.agg(
        sum_or_zero("n").alias("n_held_out"),
        safe_divide(F.sum("n_right"), F.sum("n")).alias("accuracy"),
        safe_divide(F.max("n"), F.sum("n")).alias("baseline_accuracy"),
    )


def predict_demand(
    transactions: DataFrame, cutoff: Column, horizon: int = DEMAND_HORIZON_DAYS
) -> DataFrame:
    """Predict each product's units sold in the ``horizon`` days after ``cutoff``.

    Also returns the actual units for that period and the one before it.

    A pooled linear model combines the sales rates over short and long lookbacks, so low-volume
    products benefit from the others' data. Variance grows with volume, so training examples are
    inversely weighted by volume to keep best sellers from dominating the fit.
    """
    # Period 0 ends on the cut-off, period 1 precedes it, and period -1 is the forecast period.
    period = floor(datediff(cutoff, "sale_date") / horizon).cast("int")
    periods = range(DEMAND_TRAINING_WINDOWS + max(DEMAND_LOOKBACKS))

    def sum_units(period_idx: int) -> Column:
        return sum_or_zero(when(col("period") == period_idx, col("quantity")))

    history_df = materialize(
        filter_valid_dates(transactions)
        .filter(isnotnull("product_id"))
        .withColumn("period", period)
        .groupBy("product_id")
        .agg(
            F.max("period").alias("first_period"),
            sum_units(-1).alias("actual_units"),
            array(*map(sum_units, periods)).alias("history"),
        )
        .filter(col("first_period") >= 0)
    )

    def compute_sales_rates(latest_period: Column) -> Column:
        """Average units over each lookback ending at ``latest_period``, truncated at the first sale."""
        spans = (
            least(lit(n), col("first_period") - latest_period + 1)
            for n in DEMAND_LOOKBACKS
        )
        return array(
            *[
                _array_sum(F.slice("history", latest_period + 1, span)) / span
                for span in spans
            ]
        )

    train_df = (
        history_df.withColumn(
            "latest", explode(lit(list(range(1, DEMAND_TRAINING_WINDOWS + 1))))
        )
        .filter(col("latest") <= col("first_period"))
        .withColumn("rates", compute_sales_rates(col("latest")))
        .select(
            array_to_vector("rates").alias("features"),
            get("history", col("latest") - 1).alias("label"),
            (1 / (1 + F.abs(element_at("rates", -1)))).alias("weight"),
        )
    )
    coefficients = [1 / len(DEMAND_LOOKBACKS)] * len(DEMAND_LOOKBACKS)
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        estimator = LinearRegression(
            fitIntercept=False, weightCol="weight", regParam=1e-3
        )
        coefficients = estimator.fit(train_df).coefficients.toArray().tolist()
    predicted = _array_sum(
        zip_with(
            compute_sales_rates(lit(0)), lit(coefficients), lambda rate, w: rate * w
        )
    )
    return history_df.select(
        "product_id",
        get("history", 0).alias("previous_units"),
        "actual_units",
        greatest(predicted, lit(0.0)).alias("predicted_units"),
    )


def predict_rating(reviews: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predict each distinct review's expected rating with naive Bayes on unigrams and bigrams.

    20% of the reviews rated 1 to 5 are excluded from training and flagged as ``held_out``. Feature
    hashing keeps the model size fixed regardless of vocabulary size.
    """
    is_rated = coalesce(col("rating").between(1, 5), lit(False))
    terms_df = (
        reviews.select("review_id", "rating", "review_text")
        .distinct()
        .withColumn("words", tokenize("review_text"))
        .withColumn("terms", array_distinct(concat("words", bigrams(col("words")))))
    )
    hashing_tf = HashingTF(
        numFeatures=N_TEXT_FEATURES, inputCol="terms", outputCol="features"
    )
    features_df = materialize(
        hashing_tf.transform(terms_df).select(
            "review_id",
            "rating",
            (is_rated & held_out("review_id", seed=seed)).alias("held_out"),
            size("terms").alias("n_terms"),
            "features",
        )
    )

    train_df = features_df.filter(is_rated & ~col("held_out"))
    ratings = sorted(
        row.rating for row in train_df.select("rating").distinct().collect()
    )
    expected_rating = lit(NEUTRAL_RATING)
    if ratings:
        label = array_position(lit(ratings), col("rating")) - 1
        estimator = NaiveBayes(smoothing=0.1, probabilityCol="", predictionCol="")
        features_df = estimator.fit(train_df.withColumn("label", label)).transform(
            features_df
        )
        features_df = features_df.withColumn(
            "evidence", vector_to_array("rawPrediction")
        )
        # Temperature scaling: overlapping terms make naive Bayes overconfident, more so on long texts.
        temperature = sqrt(greatest("n_terms", lit(1)))
        weights = [
            exp((col("evidence")[i] - array_max("evidence")) / temperature)
            for i in range(len(ratings))
        ]
        expected_rating = sum(
            weight * rating for weight, rating in zip(weights, ratings)
        ) / sum(weights)
    predicted = least(greatest(expected_rating, lit(1.0)), lit(5.0))
    return features_df.select(
        "review_id", "rating", "held_out", predicted.alias("predicted_rating")
    )


def rating_error(predictions: DataFrame) -> DataFrame:
    """Return the holdout RMSE of the model and of a baseline that predicts the training mean."""
    rating = col("rating")
    train_df = predictions.filter(rating.between(1, 5) & ~col("held_out"))
    test_df = predictions.filter("held_out").withColumn(
        "mean", train_df.agg(avg(rating)).scalar()
    )
    return test_df.agg(
        count("*").alias("n_held_out"),
        sqrt(avg((rating - col("predicted_rating")) ** 2)).alias("rmse"),
        sqrt(avg((rating - col("mean")) ** 2)).alias("baseline_rmse"),
    )


def _purchase_features_agg(as_of: Column) -> Column:
    """Aggregate a customer's purchase features as of a date; null if they had no purchases yet."""
    age_days = datediff(as_of, "sale_date")
    days_ago = when(age_days >= 0, age_days)
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    n_orders = count(days_ago)
    orders_missed = recency * n_orders / (tenure + TENURE_PRIOR_DAYS)
    features = [
        sqrt(recency),
        log1p(n_orders),
        log1p(orders_missed),
        recency / (tenure + 1),
    ]
    return when(n_orders > 0, array(*features))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
