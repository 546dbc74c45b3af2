"""Learning jobs over the orders log: outcome prediction and demand forecasting.

Both jobs build their training rows with DataFrame operations and fit with
Spark ML, so features and fitting run distributed.  Per-account history
("this customer's outcomes before the order arrived") is a running count
over time; a single window per account would put a hot account in one task,
so the running count is split by hour: per-(account, hour) totals give each
hour its offset, and the window inside an hour only orders that hour's rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.time import MICROS_PER_HOUR
from holdfast.operators.records import new_orders
from holdfast.schemas import CONFIRMED, NEW, OUTCOME_STATUSES
from holdfast.session import new_version_dir
from holdfast.sources.tables import load

FEATURES = [
    "price", "product_count", "customer_available", "product_available",
    "customer_prior_outcomes", "customer_prior_confirm_rate",
    "product_prior_outcomes", "product_prior_confirm_rate",
]


def _hour(ts: str) -> F.Column:
    micros = F.unix_micros(F.col(ts))
    return micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))


def prior_counts(events: DataFrame, account: str, prefix: str, accounts: DataFrame | None = None) -> DataFrame:
    """Per order row: outcomes and confirmations of the account strictly before it.

    ``events`` rows: account column, ``t`` (micros), ``kind`` (0 order,
    1 outcome), ``confirmed`` (0/1, outcomes only), ``seq``.  Outcomes at the
    same instant as an order do not count for it.  With ``accounts`` each row
    also has the account's opening ``available`` amount.
    """
    e = events.withColumn("hour", F.col("t") - F.pmod(F.col("t"), F.lit(MICROS_PER_HOUR)))
    per_hour = e.groupBy(account, "hour").agg(
        F.sum("kind").alias("h_out"), F.sum("confirmed").alias("h_conf")
    )
    before = Window.partitionBy(account).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(
        account, "hour",
        F.coalesce(F.sum("h_out").over(before), F.lit(0)).alias("off_out"),
        F.coalesce(F.sum("h_conf").over(before), F.lit(0)).alias("off_conf"),
    )
    more = []
    if accounts is not None:  # there are fewer hours of accounts than orders
        more = [f"{prefix}_available"]
        offsets = offsets.join(accounts.select(F.col("id").alias(account), F.col("available").alias(more[0])), account, "left")
    earlier = Window.partitionBy(account, "hour").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    ranked = e.select(
        account, "hour", "seq", "kind",
        F.coalesce(F.sum("kind").over(earlier), F.lit(0)).alias("in_out"),
        F.coalesce(F.sum("confirmed").over(earlier), F.lit(0)).alias("in_conf"),
    ).filter(F.col("kind") == 0)
    outs, confs = F.col("off_out") + F.col("in_out"), F.col("off_conf") + F.col("in_conf")
    return ranked.join(offsets, [account, "hour"]).select(
        "seq",
        outs.alias(f"{prefix}_prior_outcomes"),
        F.when(outs > 0, confs / outs).otherwise(F.lit(0.5)).alias(f"{prefix}_prior_confirm_rate"),
        *more,
    )


def outcome_training_rows(log: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per keyed NEW order: features known at arrival and the label (ends CONFIRMED)."""
    orders = new_orders(log).filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    status, customer, product = F.col("value.status"), F.col("value.customer_id"), F.col("value.product_id")
    # Copies of a record change none of these.
    keys = log.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.max(F.struct("seq", status.alias("status"))).alias("last"),
        F.min(F.when(status.isin(*OUTCOME_STATUSES), F.struct("ts", "seq", status.alias("status")))).alias("outcome"),
        F.max(F.when((status == NEW) & customer.isNotNull() & product.isNotNull(),
                     F.struct("seq", customer.alias("customer_id"), product.alias("product_id")))).alias("order"))
    # Each key's first outcome counts for the accounts of the order it decides.
    outcomes = keys.filter(F.col("outcome").isNotNull() & F.col("order").isNotNull())

    def events(account):
        o = orders.select(account, F.unix_micros("ts").alias("t"), F.lit(0).alias("kind"),
                          F.lit(0).alias("confirmed"), "seq")
        x = outcomes.select(F.col(f"order.{account}"), F.unix_micros("outcome.ts").alias("t"), F.lit(1).alias("kind"),
                            (F.col("outcome.status") == CONFIRMED).cast("int").alias("confirmed"),
                            F.lit(None).cast("long").alias("seq"))
        return o.unionByName(x)

    rows = (
        orders.select("seq", "key", "ts", "price", "product_count")
        .join(prior_counts(events("customer_id"), "customer_id", "customer", customers), "seq", "left")
        .join(prior_counts(events("product_id"), "product_id", "product", products), "seq", "left")
        .join(keys.select("key", F.col("last.status").alias("final_status")), "key", "left")
    )
    return rows.select(
        "seq", "key", "ts",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        (F.col("final_status") == CONFIRMED).cast("double").alias("label"),
    ).filter(F.col("label").isNotNull())


AUC_BINS = 10_000


def binned_auc(scored: DataFrame, bins: int = AUC_BINS) -> float:
    """Area under ROC from a histogram of scores in ``bins`` buckets.

    The histogram is a grouped count (at most ``bins + 1`` rows), so only that
    bounded table reaches the driver; ties within a bucket count one half.
    """
    p1 = vector_to_array(F.col("probability"))[1]
    hist = scored.groupBy(F.floor(p1 * F.lit(bins)).alias("b")).agg(
        F.sum("label").alias("pos"), F.sum(1.0 - F.col("label")).alias("neg")
    ).collect()
    total_pos = sum(r["pos"] for r in hist)
    total_neg = sum(r["neg"] for r in hist)
    if not total_pos or not total_neg:
        return float("nan")
    above, area = 0.0, 0.0
    for r in sorted(hist, key=lambda r: r["b"], reverse=True):
        area += r["neg"] * (above + 0.5 * r["pos"])
        above += r["pos"]
    return area / (total_pos * total_neg)


def outcome_model(spark: SparkSession, tables_dir: str, holdout: float = 0.2) -> DataFrame:
    """Fit a logistic model on earlier orders and score the later ``holdout`` share.

    Returns named measures of the held-out fit: rows, positive rate, the
    majority-class accuracy, the model's accuracy and its area under ROC.
    """
    rows = outcome_training_rows(
        load(spark, tables_dir, "order_log"),
        load(spark, tables_dir, "customer_accounts"),
        load(spark, tables_dir, "product_accounts"),
    ).checkpoint()
    cut = rows.select(F.percentile_approx(F.unix_micros("ts"), 1.0 - holdout, 10_000)).first()[0]
    train = rows.filter(F.unix_micros("ts") <= cut)
    test = rows.filter(F.unix_micros("ts") > cut)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    # Scoring uses the stored model: a freshly fitted one holds on to its session, which tasks cannot take along.
    path = new_version_dir(spark, "outcome_model")
    pipeline.fit(train).write().save(path)
    model = PipelineModel.load(path)
    scored = model.transform(test)
    auc = binned_auc(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("positive_rate"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    train_rows = train.count()
    pos = stats["positive_rate"] or 0.0
    measures = [
        ("train_rows", float(train_rows)),
        ("test_rows", float(stats["test_rows"])),
        ("positive_rate", float(pos)),
        ("majority_accuracy", float(max(pos, 1.0 - pos))),
        ("accuracy", float(stats["accuracy"] or 0.0)),
        ("auc", float(auc)),
    ]
    return spark.createDataFrame(measures, "measure string, value double")


def hourly_units(log: DataFrame) -> DataFrame:
    """Units ordered per product and UTC hour (keyed NEW orders, one per seq)."""
    o = new_orders(log).filter(F.col("product_id").isNotNull())
    return o.groupBy("product_id", _hour("ts").alias("hour")).agg(
        F.sum(F.coalesce(F.col("product_count"), F.lit(0)).cast("long")).alias("units")
    )


# Candidate forecasts: weights of (hour-of-day profile, flat mean rate, last day's rate).
CANDIDATES = {
    "profile": (1.0, 0.0, 0.0),
    "flat": (0.0, 1.0, 0.0),
    "recent": (0.0, 0.0, 1.0),
    "profile_flat": (0.5, 0.5, 0.0),
    "flat_recent": (0.0, 0.5, 0.5),
    "profile_recent": (0.5, 0.0, 0.5),
}


def forecast_components(units: DataFrame, products: DataFrame, first: int, days: int, horizon_start: int) -> DataFrame:
    """Per product and hour of day of the 24 hours from ``horizon_start``: the three component forecasts.

    ``profile`` is the product's mean at that hour of day over ``days`` days
    of history (missing hours count as zero), ``flat`` its mean hourly units
    over the whole history and ``recent`` its mean hourly units over the last
    history day.
    """
    hist = units.filter((F.col("hour") >= first) & (F.col("hour") < horizon_start))
    hod = ((F.col("hour") - F.lit(first)) / F.lit(MICROS_PER_HOUR) % 24).cast("int")
    profile = hist.groupBy("product_id", hod.alias("hod")).agg((F.sum("units") / F.lit(days)).alias("profile"))
    last_day = F.col("hour") >= F.lit(horizon_start - 24 * MICROS_PER_HOUR)
    levels = hist.groupBy("product_id").agg(
        (F.sum("units") / F.lit(24.0 * days)).alias("flat"),
        (F.sum(F.when(last_day, F.col("units")).otherwise(0)) / F.lit(24.0)).alias("recent"),
    )
    hours = products.select(F.col("id").alias("product_id"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    g = hours.join(profile, ["product_id", "hod"], "left").join(levels, "product_id", "left")
    return g.select(
        "product_id",
        F.timestamp_micros(F.lit(horizon_start) + F.col("hod") * F.lit(MICROS_PER_HOUR)).alias("hour"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("profile", "flat", "recent")],
    )


def _blend(weights) -> F.Column:
    wp, wf, wr = weights
    return F.lit(wp) * F.col("profile") + F.lit(wf) * F.col("flat") + F.lit(wr) * F.col("recent")


def choose_candidate(units: DataFrame, products: DataFrame, first: int, days: int, horizon_start: int) -> str:
    """The candidate with the least squared error on the last history day, fitted on the days before it."""
    day = 24 * MICROS_PER_HOUR
    comps = forecast_components(units, products, first, max(days - 1, 1), horizon_start - day)
    actual = units.filter((F.col("hour") >= horizon_start - day) & (F.col("hour") < horizon_start)).select(
        "product_id", F.timestamp_micros("hour").alias("hour"), "units")
    j = comps.join(actual, ["product_id", "hour"], "left").fillna(0, ["units"])
    errs = j.agg(*[F.avg((_blend(w) - F.col("units")) ** 2).alias(n) for n, w in CANDIDATES.items()]).first()
    return min(CANDIDATES, key=lambda n: (errs[n], n))


def seasonal_forecast(units: DataFrame, products: DataFrame, first: int, days: int, horizon_start: int,
                      method: str | None = None) -> DataFrame:
    """Forecast 24 hours from ``horizon_start`` for every product with the chosen candidate blend."""
    method = method or choose_candidate(units, products, first, days, horizon_start)
    comps = forecast_components(units, products, first, days, horizon_start)
    return comps.select("product_id", "hour", _blend(CANDIDATES[method]).alias("forecast_units"),
                        F.lit(method).alias("method"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's forecast hourly units for the day after the orders log ends."""
    log = load(spark, tables_dir, "order_log")
    products = load(spark, tables_dir, "product_accounts")
    units = hourly_units(log).checkpoint()
    span = units.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    if span["first"] is None:
        return seasonal_forecast(units, products, 0, 1, 0, method="flat").filter(F.lit(False))
    first, last = int(span["first"]), int(span["last"])
    horizon = last + MICROS_PER_HOUR
    days = max(1, -(-(horizon - first) // (24 * MICROS_PER_HOUR)))
    return seasonal_forecast(units, products, first, days, horizon)
