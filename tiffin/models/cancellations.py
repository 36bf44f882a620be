"""Predict order cancellation probability from features available at order time.

The logistic regression uses the hour, the weekday, and the restaurant's and user's cancellation
rates in excess of the global mean. Both rates are target encodings joined from lookup tables, so
the model has the same few dozen coefficients regardless of the number of users.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tiffin.operators.keyed import join_lookup
from tiffin.plans.dimensions import CANCELLED, is_closed
from tiffin.storage.scratch import materialize, scratch_scope

_ENTITY_COLUMNS = ["restaurant_id", "user_id"]
# Smooth each entity's rate towards the global mean by adding this many pseudo-orders.
_PRIOR_ORDERS = 30
_NUM_FOLDS = 5
_L2_PENALTY = 0.01


def label() -> Column:
    """Return 1 for a cancelled order, 0 for a closed order, and null if the outcome is unknown."""
    return when(col("order_status") == CANCELLED, 1).when(is_closed(), 0).alias("label")


@scratch_scope()
def train(orders: DataFrame, model_dir: str) -> None:
    """Train on labeled orders that have a timestamp and save the model to a new directory."""
    spark = orders.sparkSession
    fold = pmod(xxhash64("order_key"), lit(_NUM_FOLDS)).alias("fold")
    labeled = orders.select("order_ts", *_ENTITY_COLUMNS, fold, label()).dropna(
        subset=["order_ts", "label"]
    )
    labeled = materialize(labeled)
    global_mean = labeled.agg(avg("label")).first()[0] or 0.0

    examples = labeled
    for entity_col in _ENTITY_COLUMNS:
        _compute_out_of_fold_rates(labeled, entity_col, global_mean).write.parquet(
            f"{model_dir}/{entity_col}"
        )
        rates = spark.read.parquet(f"{model_dir}/{entity_col}")
        rates = rates.select(
            entity_col, "fold", col("out_of_fold").alias(f"{entity_col}_rate")
        )
        examples = join_lookup(examples, rates, [entity_col, "fold"], "left")

    # Add one all-zero example per class so the fit is defined even if the history lacks a class.
    prior = spark.range(2, numPartitions=1).select(col("id").cast("int").alias("label"))
    examples = examples.unionByName(prior, allowMissingColumns=True).select(
        "label", _build_feature_vector()
    )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(
        materialize(examples)
    )
    model.save(f"{model_dir}/regression")


def score(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add `cancel_probability` using a saved model. Unseen restaurants and users get the mean rate."""
    enriched = orders
    for entity_col in _ENTITY_COLUMNS:
        rates = orders.sparkSession.read.parquet(f"{model_dir}/{entity_col}").filter(
            "is_first_fold"
        )
        rates = rates.select(entity_col, col("overall").alias(f"{entity_col}_rate"))
        enriched = join_lookup(enriched, rates, [entity_col], "left")
    model = LogisticRegressionModel.load(f"{model_dir}/regression")
    scored = model.transform(enriched.select(*orders.columns, _build_feature_vector()))
    probability = vector_to_array(col("probability"))[1].alias("cancel_probability")
    return scored.select(*orders.columns, probability)


def _compute_out_of_fold_rates(
    labeled: DataFrame, entity_col: str, global_mean: float
) -> DataFrame:
    """Compute each entity's `overall` and `out_of_fold` excess cancellation rates.

    Training on out-of-fold rates prevents an order's label from leaking into its own features.
    """
    fold_stats = (
        labeled.dropna(subset=[entity_col])
        .groupBy(entity_col, "fold")
        .agg(
            F.sum(col("label") - global_mean).alias("excess"),
            count("*").alias("orders"),
        )
    )
    entity_window = Window.partitionBy(entity_col)
    total_excess = F.sum("excess").over(entity_window)
    total_orders = F.sum("orders").over(entity_window)
    out_of_fold_rate = (total_excess - col("excess")) / (
        total_orders - col("orders") + _PRIOR_ORDERS
    )
    return fold_stats.select(
        entity_col,
        "fold",
        (col("fold") == F.min("fold").over(entity_window)).alias("is_first_fold"),
        (total_excess / (total_orders + _PRIOR_ORDERS)).alias("overall"),
        out_of_fold_rate.alias("out_of_fold"),
    )


def _build_feature_vector() -> Column:
    def one_hot(value: Column, size: int) -> Column:
        indices = sequence(lit(0), lit(size - 1))
        return transform(indices, lambda index: index.eqNullSafe(value).cast("double"))

    hour = one_hot(F.hour("order_ts"), 24)
    weekday = one_hot(F.weekday(col("order_ts").cast("date")), 7)
    rates = array(
        *[coalesce(f"{entity_col}_rate", lit(0.0)) for entity_col in _ENTITY_COLUMNS]
    )
    return array_to_vector(concat(hour, weekday, rates)).alias("features")
