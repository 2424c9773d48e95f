"""Delivery cost and cancellation models, trained on older batches and applied to recent ones.

Labels of recent rows never leak into training, so the results also serve as a holdout evaluation.

Outliers are neither dropped nor clipped. Amounts and distances use bounded piecewise linear features
whose last segment absorbs unit and data entry errors, and costs are fitted with a robust loss.
"""

import sys
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.functions.moments import parse_timestamp
from dailylake.functions.numbers import finite_or_null
from dailylake.functions.sql import literal
from dailylake.operators.skew import lookup_join, salted_join
from dailylake.plans.facts import DELIVERED, DISTANCE_COLUMN, FINISHED
from dailylake.runtime import run_concurrently, materialize, store
from dailylake.sources.landing import get_max_ingest_date

RECENT_DAYS = 14

# Huber loss: relative errors above roughly this threshold are penalized linearly instead of quadratically.
ROBUST_LOSS_THRESHOLD = 0.2
_REWEIGHT_ITERATIONS = 2

# Weight, in orders, of the prior that smooths channel and store cancellation rates toward the overall rate.
PRIOR_ORDERS = 100

_TIME_FEATURES = (*(f"int(watch = {bucket})" for bucket in range(8)), "weekend")


def estimate_delivery_costs(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return `actual_cost` and `estimated_cost` for each pair of recent finished order and completed delivery.

    Log cost is modeled as the sum of piecewise linear functions of the order's total distance and
    delivery fee, plus time-of-day and weekend effects. Interaction terms let the effect of distance
    vary with the number of orders that share the delivery.
    """
    join_key = "delivery_order_id"
    orders = (
        _with_time_features(orders)
        .where(FINISHED)
        .withColumn("cost", F.expr(finite_or_null("order_delivery_cost")))
    )
    delivered = deliveries.where(DELIVERED)
    (fee_scale,), (distance_scale,) = run_concurrently(
        orders.sparkSession,
        [
            lambda: _geometric_means(
                orders.where("NOT recent"), ["order_delivery_fee"]
            ),
            lambda: _geometric_means(delivered, [DISTANCE_COLUMN]),
        ],
    )
    delivery_distances = delivered.selectExpr(
        join_key, "delivery_id", f"{finite_or_null(DISTANCE_COLUMN)} AS way"
    ).distinct()
    order_shares = (
        orders.select(join_key, "order_id")
        .distinct()
        .groupBy(join_key)
        .agg(F.expr("round(1 / count(*), 1) AS share"))
    )
    distance_features = (
        delivery_distances.groupBy(join_key)
        .agg(F.expr("sum(way) AS way"))
        .join(order_shares, join_key)
    )
    input_columns = ["way", "fee", "share", "watch", "weekend"]
    features_df = materialize(
        lookup_join(orders, distance_features, [join_key])
        .withColumns(
            {
                "way": _scale_to_unit_interval("way", distance_scale),
                "fee": _scale_to_unit_interval("order_delivery_fee", fee_scale),
            }
        )
        .select("order_id", join_key, "recent", "cost", *input_columns)
    )
    distance_features, fee_features = _piecewise_linear_terms(
        "way", 12
    ), _piecewise_linear_terms("fee", 6)
    terms = [
        *distance_features,
        *(f"{term} * share" for term in distance_features),
        *fee_features,
        *(f"{term} * int(way IS NULL)" for term in fee_features),
        *_TIME_FEATURES,
    ]
    training_df = materialize(
        features_df.where("NOT recent AND cost IS NOT NULL")
        .groupBy(*input_columns, F.expr("round(asinh(cost), 1)"))
        .agg(F.expr("avg(asinh(cost)) AS label"), F.expr("count(*) AS orders"))
        .withColumn("features", _assemble_features(terms))
    )
    estimate_expr = "double(NULL)"
    if not training_df.isEmpty():
        regression = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-3
        )
        prediction_expr = "label"
        for _ in range(1 + _REWEIGHT_ITERATIONS):
            weight_expr = f"orders / greatest(1, abs(label - ({prediction_expr})) / {ROBUST_LOSS_THRESHOLD})"
            prediction_expr = _linear_predictor_expr(
                regression.fit(training_df.withColumn("weight", F.expr(weight_expr))),
                terms,
            )
        estimate_expr = f"round(least(greatest(sinh({prediction_expr}), 0), {sys.float_info.max}D), 2)"
    return salted_join(
        features_df.where("recent").selectExpr(
            join_key,
            "order_id",
            "cost AS actual_cost",
            f"{estimate_expr} AS estimated_cost",
        ),
        delivered.select(join_key, "delivery_id"),
        join_key,
    ).select("order_id", "delivery_id", "actual_cost", "estimated_cost")


def estimate_cancellations(orders: DataFrame) -> DataFrame:
    """Estimate the cancellation `probability` of each recent finished or canceled order.

    Fits a logistic regression on amount, delivery fee, time of day and the historical cancellation
    rates of the channel and store. The rates are joined as tables to scale to any number of stores,
    and use leave-one-out target encoding to avoid overfitting on small stores.
    """
    labeled = (
        _with_time_features(orders)
        .where("order_status IN ('FINISHED', 'CANCELED')")
        .selectExpr("*", "int(order_status = 'CANCELED') AS label")
    )
    history = labeled.where("NOT recent")
    (amount_scale, fee_scale), (base_rate,) = run_concurrently(
        orders.sparkSession,
        [
            lambda: _geometric_means(history, ["order_amount", "order_delivery_fee"]),
            history.agg(F.avg("label")).first,
        ],
    )
    output_exprs = ["order_id", "ingest_date", "label = 1 AS canceled"]
    if base_rate in (None, 0, 1):
        return (
            labeled.where("recent")
            .selectExpr(*output_exprs)
            .withColumn("probability", F.lit(base_rate).cast("double"))
        )

    features_df = materialize(
        labeled.select(
            "order_id",
            "ingest_date",
            "recent",
            "label",
            "channel_id",
            "store_id",
            _scale_to_unit_interval("order_amount", amount_scale).alias("amount"),
            _scale_to_unit_interval("order_delivery_fee", fee_scale).alias("fee"),
            "watch",
            "weekend",
        )
    )
    history = features_df.where("NOT recent")
    terms = [
        *_piecewise_linear_terms("amount", 3),
        *_piecewise_linear_terms("fee", 2),
        *_TIME_FEATURES,
    ]
    for key in ("channel_id", "store_id"):
        cancel_stats = history.groupBy(key).agg(
            F.expr(f"count(*) AS {key}_orders"), F.expr(f"sum(label) AS {key}_canceled")
        )
        features_df = lookup_join(
            features_df, store(cancel_stats, "cancel-rates"), [key], "left"
        )
        smoothed_canceled = (
            f"{key}_canceled - if(recent, 0, label) + {PRIOR_ORDERS * base_rate}D"
        )
        smoothed_total = f"{key}_orders - if(recent, 0, 1) + {PRIOR_ORDERS}"
        terms.append(f"ln(({smoothed_canceled}) / ({smoothed_total}) / {base_rate}D)")
    training_df = materialize(
        features_df.where("NOT recent").select(
            "label", _assemble_features(terms).alias("features")
        )
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(training_df)
    probability_expr = (
        f"round(1 / (1 + exp(-({_linear_predictor_expr(model, terms)}))), 6)"
    )
    return features_df.where("recent").selectExpr(
        *output_exprs, f"{probability_expr} AS probability"
    )


def _with_time_features(orders: DataFrame) -> DataFrame:
    """Add `watch` (three-hour time bucket), `weekend`, and a `recent` flag for the latest ingest dates."""
    cutoff_date = (get_max_ingest_date(orders) or date.max) - timedelta(
        days=RECENT_DAYS
    )
    return orders.withColumn(
        "created_at", parse_timestamp("order_moment_created")
    ).selectExpr(
        "*",
        "hour(created_at) DIV 3 AS watch",
        "int(weekday(created_at) >= 5) AS weekend",
        f"ingest_date > {literal(cutoff_date)} AS recent",
    )


def _geometric_means(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Return the geometric mean of each column's positive values, to three significant digits."""
    means = df.selectExpr(
        *(f"coalesce(exp(avg(ln({finite_or_null(name)}))), 1)" for name in columns)
    ).first()
    return [float(f"{mean:.3g}") for mean in means]


def _scale_to_unit_interval(column: str, scale: float) -> Column:
    """Map non-negative values to [0, 1], so that `scale` maps to 0.5 and larger values approach 1."""
    return F.expr(
        f"CASE WHEN nanvl({column}, NULL) >= 0 THEN round(1 - 1 / (1 + {column} / {scale}D), 2) END"
    )


def _piecewise_linear_terms(column: str, num_segments: int) -> list[str]:
    """Return linear spline basis terms for a column scaled to [0, 1]; all are 0 where it is null."""
    return [
        f"greatest(0, 1 - abs({column} * {num_segments} - {knot}))"
        for knot in range(num_segments + 1)
    ]


def _coalesce_zero(term: str) -> str:
    return f"coalesce(double({term}), 0)"


def _assemble_features(terms: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(map(_coalesce_zero, terms))})"))


def _linear_predictor_expr(
    model: LinearRegressionModel | LogisticRegressionModel, terms: Sequence[str]
) -> str:
    """Return a fitted model's linear predictor as a SQL expression, so scoring needs no feature vectors."""
    weighted_terms = (
        f"{weight}D * {_coalesce_zero(term)}"
        for weight, term in zip(model.coefficients.toArray(), terms)
    )
    return " + ".join([f"{model.intercept}D", *weighted_terms])
