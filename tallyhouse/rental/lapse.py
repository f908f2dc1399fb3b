"""Customer churn (lapse) prediction from rental history."""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import add_months, in_month_range, timestamp_literal
from tallyhouse.rental.tables import RENTALS, RENTERS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables

_FEATURES = ("days_idle", "days_known", "last_quarter", "last_year")
# Two synthetic (features, label) examples act as a prior: a lapsed customer inactive for a year and a retained one
# inactive for a day. They keep the coefficients finite on any data, and each has the weight of one real customer.
_PRIOR_EXAMPLES = (((365, 365, 0, 1), 1.0), ((1, 364, 1, 2), 0.0))


def lapse_risk(db: Tables, cut: date, months: int = 12) -> DataFrame:
    """Predict the ``risk`` of no rentals in the next ``months`` for each customer who rented before ``cut``.

    A single regularised logistic regression is trained regardless of data size, using features as of ``months``
    before the cutoff and labels from the period up to the cutoff. Scoring uses features as of the cutoff, so no
    later data leaks into the prediction. ``lapsed`` is the observed outcome: no rentals since the cutoff.
    """
    training_cutoff = add_months(cut, -months)
    customer_features = (
        db.read(RENTALS)
        .groupBy("customer_id")
        .agg(
            _build_features(training_cutoff).alias("then"),
            (F.count_if(in_month_range("rented_at", training_cutoff, months)) == 0)
            .cast("double")
            .alias("label"),
            _build_features(cut).alias("now"),
            (F.max("rented_at") < timestamp_literal(cut)).alias("lapsed"),
        )
        .filter(F.col("now").isNotNull())
    )
    customers = materialize(
        customer_features.join(db.read(RENTERS), "customer_id", "left_semi")
    )
    log_odds = _fit_log_odds(
        customers.filter(F.col("then").isNotNull()).select("then.*", "label"),
        F.col("now"),
    )
    # Round because the last digits depend on the floating-point summation order across tasks.
    return customers.select(
        "customer_id", F.round(1 / (1 + F.exp(-log_odds)), 6).alias("risk"), "lapsed"
    )


def _build_features(cut: date) -> Column:
    """Aggregate a customer's rentals before ``cut`` into a feature struct, or null if there are none."""
    past_rented_at = F.when(
        F.col("rented_at") < timestamp_literal(cut), F.col("rented_at")
    )
    features = {
        "days_idle": F.datediff(F.lit(cut), F.max(past_rented_at)),
        # Cap tenure at one year, because it is always higher at scoring time than at training time.
        "days_known": F.least(
            F.datediff(F.lit(cut), F.min(past_rented_at)), F.lit(365)
        ),
        "last_quarter": F.count_if(
            past_rented_at >= timestamp_literal(add_months(cut, -3))
        ),
        "last_year": F.count_if(
            past_rented_at >= timestamp_literal(add_months(cut, -12))
        ),
    }
    return F.when(
        F.count(past_rented_at) > 0,
        F.struct(*(F.log1p(features[name]).alias(name) for name in _FEATURES)),
    )


def _fit_log_odds(training_data: DataFrame, features: Column) -> Column:
    """Fit the model and return the log odds of a lapse as an expression over ``features``."""
    prior_rows = (
        F.struct(*(F.lit(math.log1p(value)) for value in values), F.lit(label))
        for values, label in _PRIOR_EXAMPLES
    )
    prior = training_data.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*prior_rows))
    )
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        training_data.union(prior)
    )
    # The second term is a standard normal prior on each weight; its influence shrinks as the training set grows.
    reg_param = 0.01 + 1 / vectors.count()
    model = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-4
    ).fit(vectors)
    terms = (
        float(weight) * features[name]
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
