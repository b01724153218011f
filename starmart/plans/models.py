"""Predictive jobs trained with Spark MLlib on features the warehouse already holds.

Features are built at order grain with DataFrame joins and aggregations;
models are MLlib pipelines, so training and scoring run on the executors.
Orders whose id ends in hex digit 0 or 1 (reviews: review id) are held out
for testing; all others train.  Only values known at the moment of the
prediction are used: purchase-time facts for delivery models, delivery
facts for the review model, and the comment text for sentiment.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (IDF, HashingTF, NGram, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import day_diff
from starmart.functions.geo import great_circle_km
from starmart.functions.text import is_whitespace_only, upper_code
from starmart.plans import facts
from starmart.plans.dimensions import product_rows, zip_centroids
from starmart.plans.load import loaded_warehouse
from starmart.plans.marts import sales_view
from starmart.session import shared_dir
from starmart.sources.tables import Sources, read_sources

SEED = 7
HELD_OUT_DIGITS = ("0", "1")


def held_out(id_col: str) -> F.Column:
    """True for the test set: ids ending in hex digit 0 or 1."""
    return F.lower(F.substring(F.col(id_col), -1, 1)).isin(*HELD_OUT_DIGITS)


# -- features at purchase time ----------------------------------------------------------------
def purchase_features(src: Sources) -> DataFrame:
    """One row per order with what is known when it is placed (missing values
    stay NULL here and are imputed by each model).

    Order timing and promise, basket size and value, weight and volume,
    customer and seller location (states and zip centroids) and their
    distance.  Items are de-duplicated and reduced per order before joining."""
    orders = src["order_headers"]
    centroids = zip_centroids(src["geolocation"]).select("zip_code_prefix", "latitude", "longitude")
    products = product_rows(src["products"], src["category_translation"]).select(
        "product_id", "weight_g", "volume_cm3")
    sellers = (src["sellers"].select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                                     upper_code("seller_state").alias("seller_state"))
               .join(centroids, "zip_code_prefix", "left")
               .select("seller_id", "seller_state", F.col("latitude").alias("s_lat"),
                       F.col("longitude").alias("s_lng")))
    items = (src["order_items"].distinct().join(products, "product_id", "left")
             .join(sellers, "seller_id", "left"))
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").cast("double").alias("price"), F.sum("freight_value").cast("double").alias("freight"),
        F.sum("weight_g").cast("double").alias("weight_g"), F.sum("volume_cm3").cast("double").alias("volume"),
        F.avg("s_lat").alias("s_lat"), F.avg("s_lng").alias("s_lng"),
        F.min("seller_state").alias("seller_state"))
    customers = (src["customers"].select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                                         upper_code("customer_state").alias("customer_state"))
                 .join(centroids, "zip_code_prefix", "left")
                 .select("customer_id", "customer_state", F.col("latitude").alias("c_lat"),
                         F.col("longitude").alias("c_lng")))
    ts = F.col("order_purchase_timestamp")
    return (orders.join(customers, "customer_id", "left").join(basket, "order_id", "left")
            .select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                    "order_estimated_delivery_date", "customer_state", "seller_state",
                    F.month(ts).alias("month"), F.dayofweek(ts).alias("weekday"),
                    F.hour(ts).alias("hour"), F.dayofyear(ts).alias("day_of_year"),
                    F.datediff(ts.cast("date"), F.lit("2016-01-01").cast("date")).alias("day_index"),
                    day_diff("order_estimated_delivery_date", "order_purchase_timestamp").alias("promised_days"),
                    "n_items", "n_sellers", "price", "freight", "weight_g", "volume",
                    "c_lat", "c_lng", "s_lat", "s_lng",
                    great_circle_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
                    .alias("distance_km")))


PURCHASE_NUMERIC = ["month", "weekday", "hour", "day_of_year", "day_index", "promised_days", "n_items",
                    "n_sellers", "price", "freight", "weight_g", "volume", "c_lat", "c_lng", "s_lat",
                    "s_lng", "distance_km"]
STATE_COLUMNS = ["customer_state", "seller_state"]


def _indexers(cols: list[str]) -> list[StringIndexer]:
    return [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]


def _assembler(numeric: list[str], categorical: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=numeric + [f"{c}_ix" for c in categorical],
                           outputCol="features", handleInvalid="keep")


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0.0, subset=cols)


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return read_sources(spark, source_dir)


# -- late delivery --------------------------------------------------------------------------
def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability, at purchase, that an order arrives after its promised date.

    Features are what is known at purchase; no order's delivery is among them."""
    feats = purchase_features(_sources(spark, source_dir)).where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull())
    feats = _fill(feats, PURCHASE_NUMERIC).withColumn(
        "label", (day_diff("order_delivered_customer_date", "order_estimated_delivery_date") > 0)
        .cast("double"))
    feats = feats.checkpoint(eager=True)
    model = Pipeline(stages=_indexers(STATE_COLUMNS) + [
        _assembler(PURCHASE_NUMERIC, STATE_COLUMNS),
        RandomForestClassifier(numTrees=100, maxDepth=8, minInstancesPerNode=20, maxBins=64,
                               seed=SEED)]).fit(
        feats.where(~held_out("order_id")))
    scored = model.transform(feats.where(held_out("order_id")))
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


# -- delivery days --------------------------------------------------------------------------
def delivery_days_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted days from purchase to delivery (random-forest regression)."""
    feats = purchase_features(_sources(spark, source_dir)).where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull())
    feats = _fill(feats, PURCHASE_NUMERIC).withColumn(
        "label", day_diff("order_delivered_customer_date", "order_purchase_timestamp").cast("double"))
    model = Pipeline(stages=_indexers(STATE_COLUMNS) + [
        _assembler(PURCHASE_NUMERIC, STATE_COLUMNS),
        RandomForestRegressor(numTrees=60, maxDepth=8, minInstancesPerNode=5, maxBins=64,
                              seed=SEED)]).fit(feats.where(~held_out("order_id")))
    return (model.transform(feats.where(held_out("order_id")))
            .select("order_id", F.col("prediction").alias("predicted_days")))


# -- review score ---------------------------------------------------------------------------
def delivery_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-level facts known at delivery: lateness, delivery time, money,
    basket, main category and geography, from the item fact and dimensions."""
    wh = loaded_warehouse(spark, source_dir)
    f = wh.fact()
    p = wh.table("dim_product").select("product_key", "category_name_en")
    c = wh.table("dim_customer").select("customer_key", F.col("state").alias("customer_state"))
    s = wh.table("dim_seller").select("seller_key", F.col("state").alias("seller_state"))
    rows = f.join(p, "product_key").join(c, "customer_key").join(s, "seller_key")
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("seller_key").alias("n_sellers"),
        F.sum("price").cast("double").alias("price"), F.sum("freight_value").cast("double").alias("freight"),
        F.max("delivery_days").cast("double").alias("delivery_days"),
        F.max("delivery_delay_days").cast("double").alias("delay_days"),
        F.max(F.when(F.col("delivery_delay_days") > 0, 1.0).otherwise(0.0)).alias("is_late"),
        F.max(F.when(F.col("delivered_date_key") == -1, 1.0).otherwise(0.0)).alias("undelivered"),
        F.min("category_name_en").alias("category"), F.min("customer_state").alias("customer_state"),
        F.min("seller_state").alias("seller_state"))


REVIEW_NUMERIC = ["n_items", "n_sellers", "price", "freight", "delivery_days", "delay_days", "is_late",
                  "undelivered"]
REVIEW_CATEGORICAL = ["category", "customer_state", "seller_state"]


def _distribution_median(probability: str, classes: int) -> F.Column:
    """Smallest class whose cumulative predicted probability reaches one half:
    the prediction that minimises the expected absolute error."""
    p = vector_to_array(F.col(probability))
    expr = F.lit(float(classes - 1))
    cums = []
    running = None
    for k in range(classes):
        running = p[k] if running is None else running + p[k]
        cums.append(running)
    for k in range(classes - 1, -1, -1):
        expr = F.when(cums[k] >= 0.5, F.lit(float(k))).otherwise(expr)
    return expr


def review_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted review score of an order from what is known at delivery, in [1, 5].

    A random forest estimates the distribution of the score; the prediction
    is its median, which is what minimises the mean absolute error."""
    labels = facts.latest_review(read_sources(spark, source_dir, ["reviews"])["reviews"]) \
        .where(F.col("review_score").between(1, 5)) \
        .select("order_id", F.col("review_score").cast("double").alias("label"))
    # every labelled order is scored, also those that never reached the fact
    feats = labels.join(delivery_features(spark, source_dir), "order_id", "left")
    feats = feats.fillna(-1.0, subset=["delivery_days", "delay_days"]).fillna(0.0, subset=REVIEW_NUMERIC)
    # Written once: every stage of the model and the scoring read it.
    feats = feats.checkpoint(eager=True)
    model = Pipeline(stages=_indexers(REVIEW_CATEGORICAL) + [
        _assembler(REVIEW_NUMERIC, REVIEW_CATEGORICAL),
        RandomForestClassifier(numTrees=60, maxDepth=6, minInstancesPerNode=10, maxBins=128,
                               seed=SEED)]).fit(feats.where(~held_out("order_id")))
    pred = F.least(F.lit(5.0), F.greatest(F.lit(1.0), _distribution_median("probability", 6)))
    return (model.transform(feats.where(held_out("order_id")))
            .select("order_id", pred.alias("predicted_score")))


# -- review text sentiment -------------------------------------------------------------------
def sentiment_rows(reviews: DataFrame) -> DataFrame:
    """Distinct commented reviews scored other than 3, with their text and positive label."""
    msg = F.col("review_comment_message")
    return (reviews.where(msg.isNotNull() & ~is_whitespace_only(msg) & F.col("review_score").isNotNull()
                          & (F.col("review_score") != 3))
            .select("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message")
            .dropDuplicates(["review_id", "order_id"])
            .withColumn("text", F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), msg))
            .withColumn("label", (F.col("review_score") >= 4).cast("double")))


def review_text_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive-comment probability from title and message text (hashed word and
    word-pair TF-IDF with logistic regression)."""
    rows = sentiment_rows(read_sources(spark, source_dir, ["reviews"])["reviews"])
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}!?]+",
                               toLowercase=True, minTokenLength=1)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 16)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 16)
    assemble = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(maxIter=30, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[tokenizer, pairs, tf_words, tf_pairs, assemble, idf, lr]).fit(
        rows.where(~held_out("review_id")))
    return (model.transform(rows.where(held_out("review_id")))
            .select("review_id", "order_id", vector_to_array("probability")[1].alias("positive_probability")))


# -- customer segments ------------------------------------------------------------------------
SEGMENTS = 5


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying people clustered by recency, frequency, spend and location (k-means
    on standardised features).  Output: person, segment and the features."""
    shared_dir(spark)  # make sure a reliable checkpoint folder is set
    src = read_sources(spark, source_dir, ["customers", "order_headers", "order_items", "geolocation"])
    centroids = zip_centroids(src["geolocation"]).select("zip_code_prefix", "latitude", "longitude")
    orders = (src["order_headers"].where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", "order_purchase_timestamp"))
    persons = src["customers"].select("customer_id", "customer_unique_id",
                                      F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
    spend = (src["order_items"].distinct().groupBy("order_id")
             .agg((F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0)))
                  .cast("double").alias("amount")))
    rows = orders.join(persons, "customer_id").join(spend, "order_id")
    w = Window.partitionBy("customer_unique_id").orderBy(F.col("order_purchase_timestamp").desc(), "order_id")
    # Written once: the reference date, the scaler, k-means and the output all read it.
    people = (rows.withColumn("_rn", F.row_number().over(w)).groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").cast("date").alias("last_date"),
        F.count_distinct("order_id").alias("frequency"), F.sum("amount").alias("monetary"),
        F.max(F.when(F.col("_rn") == 1, F.col("zip_code_prefix"))).alias("zip_code_prefix"))
        .join(centroids, "zip_code_prefix", "left").checkpoint(eager=True))
    reference = people.agg(F.date_add(F.max("last_date"), 1)).first()[0]
    feats = (people.withColumn("recency_days", F.datediff(F.lit(reference), F.col("last_date")))
             .withColumn("log_monetary", F.log1p("monetary"))
             .fillna(0.0, subset=["latitude", "longitude"]))
    cols = ["recency_days", "frequency", "log_monetary", "latitude", "longitude"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=SEGMENTS, seed=SEED, featuresCol="features", predictionCol="segment")]).fit(feats)
    return model.transform(feats).select(
        "customer_unique_id", F.col("segment").cast("int"), "recency_days", "frequency",
        F.col("monetary").cast("decimal(20,2)").alias("monetary"), "latitude", "longitude")


# -- category demand forecast ------------------------------------------------------------------
LAGS = 3


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's item revenue per category from its monthly history.

    Each category's months from its first sale to the latest month of the
    data form a gap-free series (missing months are 0).  A linear model on
    the last three months and the calendar month, trained across categories,
    predicts the month after the latest one; forecasts are not negative."""
    sales = sales_view(loaded_warehouse(spark, source_dir), ["product_category", "year_month", "price"]) \
        .where(F.col("year_month").isNotNull())
    monthly = (sales.groupBy("product_category", F.to_date(F.concat("year_month", F.lit("-01"))).alias("month"))
               .agg(F.sum("price").cast("double").alias("revenue")))
    last = monthly.agg(F.max("month")).first()[0]
    spans = monthly.groupBy("product_category").agg(F.min("month").alias("first"))
    grid = spans.select("product_category", F.explode(F.sequence(
        "first", F.add_months(F.lit(last), 1), F.expr("interval 1 month"))).alias("month"))
    series = (grid.join(monthly, ["product_category", "month"], "left")
              .fillna(0.0, subset=["revenue"]))
    w = Window.partitionBy("product_category").orderBy("month")
    for i in range(1, LAGS + 1):
        series = series.withColumn(f"lag{i}", F.lag("revenue", i).over(w))
    series = series.withColumn("calendar_month", F.month("month").cast("double"))
    feats = [f"lag{i}" for i in range(1, LAGS + 1)] + ["calendar_month"]
    assembled = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep")
    target = F.add_months(F.lit(last), 1)
    train = series.where((F.col("month") <= F.lit(last)) & F.col(f"lag{LAGS}").isNotNull())
    model = Pipeline(stages=[assembled, LinearRegression(labelCol="revenue", regParam=0.1)]).fit(train)
    upcoming = series.where(F.col("month") == target).fillna(0.0, subset=feats)
    return (model.transform(upcoming)
            .select("product_category", F.date_format("month", "yyyy-MM").alias("forecast_month"),
                    F.greatest(F.lit(0.0), F.col("prediction")).alias("forecast_revenue"),
                    F.col("lag1").alias("last_month_revenue")))
