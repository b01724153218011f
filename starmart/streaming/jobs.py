"""Streaming jobs over landing folders of source files.

Each job reads a landing folder with the declared schema, oldest file
first, and keeps its progress in a checkpoint folder, so it can be stopped
at any point and started again (``run_until_caught_up`` processes what has
landed and stops; a long-running trigger works the same way).

* Staging and alerts append to file sinks, whose commit log makes each
  micro-batch land exactly once.  Alerts de-duplicate on their key with
  Spark's state store, which then holds only the keys that alerted.
* The lifecycle snapshot and the daily sales are maintained with
  ``foreachBatch`` upserts into partitioned tables (the snapshot by a hash
  bucket of the order id, the sales by purchase month): a micro-batch reads
  and rewrites only the partitions it touches, and applying the same batch
  twice (after a restart) gives the same tables, so no unbounded streaming
  state is needed to be exactly-once.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import date_key, day_diff
from starmart.functions.text import is_whitespace_only, normalize_text, upper_code
from starmart.operators.merge import insert_if_new, merge_into
from starmart.plans import facts
from starmart.plans.dimensions import UNKNOWN_KEY, UNKNOWN_VALUE
from starmart.schemas import SOURCE_SCHEMAS
from starmart.sources.store import TableStore, path_exists

MONTH = "yyyymm"


def read_landing(spark: SparkSession, landing: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``, oldest first."""
    return (spark.readStream.schema(SOURCE_SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start queries with ``partitions`` state partitions (stateful operators
    take their partition count from ``spark.sql.shuffle.partitions`` when a
    query first starts; the checkpoint keeps it afterwards).  The session
    setting is restored on exit; None leaves it as it is."""
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The month-partitioned table at ``path``, or None before its first write.

    Dynamic partition overwrites leave no ``_SUCCESS`` marker at the root,
    so the folder itself tells whether the table exists."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def _replace_months(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))


# -- staging of landed files ---------------------------------------------------------------
def stage_order_files(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Append every landed order-header file to the staged table exactly once."""
    q = (read_landing(spark, landing, "order_headers").writeStream.format("parquet")
         .option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.schema(SOURCE_SCHEMAS["order_headers"]).parquet(target)


# -- late delivery alerts -------------------------------------------------------------------
def late_delivery_alerts(orders: DataFrame) -> DataFrame:
    """Orders delivered on a later calendar date than promised, one per order."""
    delivered = F.col("order_delivered_customer_date").cast("date")
    estimated = F.col("order_estimated_delivery_date").cast("date")
    return (orders.where(delivered.isNotNull() & estimated.isNotNull() & (delivered > estimated))
            .select("order_id", delivered.alias("delivered_date"), estimated.alias("estimated_date"),
                    day_diff(delivered, estimated).alias("days_late"))
            .dropDuplicates(["order_id"]))


def stream_late_delivery_alerts(spark: SparkSession, landing: str, target: str,
                                checkpoint: str, partitions: int | None = None) -> DataFrame:
    """Append one alert per late order of the landed headers; runs until caught up."""
    with state_partitions(spark, partitions):
        q = (late_delivery_alerts(read_landing(spark, landing, "order_headers"))
             .writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(target)


# -- low-score reviews ----------------------------------------------------------------------
def order_states(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """order_id with the upper-cased state of the order's customer."""
    return (orders.select("order_id", "customer_id")
             .join(customers.select("customer_id", upper_code("customer_state").alias("customer_state")),
                   "customer_id").select("order_id", "customer_state"))


def low_score_reviews(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reviews scored 1 or 2, once per (review, order), with the customer's state
    and whether there is text to read."""
    return route_low_scores(reviews, order_states(orders, customers))


def route_low_scores(reviews: DataFrame, states: DataFrame) -> DataFrame:
    """:func:`low_score_reviews` for given ``states`` (:func:`order_states`), a static table joined to the stream."""
    msg = F.col("review_comment_message")
    return (reviews.where(F.col("review_score").isin(1, 2))
            .select("review_id", "order_id", "review_score",
                    (msg.isNotNull() & ~is_whitespace_only(msg)).alias("has_message"))
            .dropDuplicates(["review_id", "order_id"])
            .join(states, "order_id", "left")
            .select("review_id", "order_id", "review_score", "has_message", "customer_state"))


def stream_low_score_reviews(spark: SparkSession, landing: str, orders: DataFrame,
                             customers: DataFrame, target: str, checkpoint: str,
                             partitions: int | None = None) -> DataFrame:
    """Append each landed review scored 1 or 2 once, with state and text flag."""
    # Written once per start: every micro-batch joins it, and orders need not meet customers again.
    states = order_states(orders, customers).checkpoint(eager=True)
    with state_partitions(spark, partitions):
        q = (route_low_scores(read_landing(spark, landing, "reviews"), states)
             .writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(target)


# -- lifecycle snapshot ---------------------------------------------------------------------
def _last_per_order(batch: DataFrame) -> DataFrame:
    """Within one micro-batch keep the last row of each order (in arrival order)."""
    ordered = batch.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.partitionBy("order_id").orderBy(F.col("_pos").desc())
    return ordered.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_pos")


SNAPSHOT_BUCKETS = 64
BUCKET = "order_bucket"


def order_bucket(buckets: int) -> F.Column:
    """Bucket of an order id: where its snapshot row lives, whatever it holds."""
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def upsert_fulfillment_batch(batch: DataFrame, out_dir: str, buckets: int = SNAPSHOT_BUCKETS) -> None:
    """Apply one micro-batch of order headers to the bucketed snapshot.

    The snapshot is partitioned by a hash bucket of order_id, so an order's
    row can only be in its own bucket: a batch reads and rewrites just the
    buckets of its orders (partition pruning), never the whole snapshot."""
    spark = batch.sparkSession
    store = TableStore(spark, f"{out_dir}/dims")
    rows = _last_per_order(batch.where(F.col("order_id").isNotNull())).checkpoint(eager=True)
    statuses = (rows.where(F.col("order_status").isNotNull())
                .select(normalize_text("order_status").alias("order_status")))
    seed = spark.createDataFrame([(UNKNOWN_KEY, UNKNOWN_VALUE)], "status_key bigint, order_status string")
    status = store.write("dim_order_status", insert_if_new(
        store.read_or_none("dim_order_status"), statuses, "status_key", "order_status", seed))
    incoming = facts.fulfillment_rows(rows, status)
    path = f"{out_dir}/snapshot"
    current = _partitioned(spark, path)
    target = None
    if current is not None:
        touched = [r[0] for r in rows.select(order_bucket(buckets)).distinct().collect()]
        target = current.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    merged = merge_into(target, incoming, ["order_id"], facts.FULFILLMENT_UPDATES,
                        columns=facts.FULFILLMENT_COLUMNS)
    # A merge into existing buckets is materialised, so they can be replaced; one task writes each bucket.
    (merged.withColumn(BUCKET, order_bucket(buckets)).repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def stream_fulfillment_upsert(spark: SparkSession, landing: str, out_dir: str,
                              checkpoint: str) -> DataFrame:
    """Upsert landed order headers into the lifecycle snapshot, batch by batch."""
    q = (read_landing(spark, landing, "order_headers").writeStream
         .foreachBatch(lambda df, _batch_id: upsert_fulfillment_batch(df, out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(f"{out_dir}/snapshot").select(*facts.FULFILLMENT_COLUMNS)


# -- daily sales ----------------------------------------------------------------------------
_ITEM_COLS = [f.name for f in SOURCE_SCHEMAS["order_items"].fields]


def add_sales_batch(batch: DataFrame, orders: DataFrame, out_dir: str) -> None:
    """Record one micro-batch of order items and refresh the daily totals of its dates.

    Items are kept once each in a table partitioned by purchase month; a
    repeat of an earlier row is found by an anti join that reads only the
    batch's months.  Totals of the batch's dates are then recomputed from
    that table, so replaying a batch changes nothing."""
    spark = batch.sparkSession
    dated = (batch.select(*_ITEM_COLS).distinct()
             .join(orders.where(F.col("order_purchase_timestamp").isNotNull())
                   .select("order_id", F.col("order_purchase_timestamp").cast("date").alias("purchase_date")),
                   "order_id")
             .withColumn(MONTH, facts.purchase_month(date_key("purchase_date")))
             .checkpoint(eager=True))
    months = [r[0] for r in dated.select(MONTH).distinct().collect()]
    if not months:
        return
    items_path = f"{out_dir}/items"
    seen = _partitioned(spark, items_path)
    fresh = dated
    if seen is not None:
        # exact repeats, NULLs equal: anti join on every item column with <=>
        b, r = dated.alias("b"), seen.where(F.col(MONTH).isin(months)).alias("s")
        same = None
        for c in _ITEM_COLS:
            cond = F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}"))
            same = cond if same is None else same & cond
        fresh = b.join(r, same, "left_anti")
    fresh.write.mode("append").partitionBy(MONTH).parquet(items_path)
    dates = dated.select("purchase_date").distinct()
    recorded = spark.read.parquet(items_path).where(F.col(MONTH).isin(months))
    totals_now = (recorded.join(dates, "purchase_date", "left_semi").groupBy("purchase_date")
                  .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(20,2)").alias("revenue"),
                       F.sum("freight_value").cast("decimal(20,2)").alias("freight"))
                  .withColumn(MONTH, facts.purchase_month(date_key("purchase_date"))))
    totals_path = f"{out_dir}/daily"
    current = _partitioned(spark, totals_path)
    if current is not None:
        keep = current.where(F.col(MONTH).isin(months)).join(dates, "purchase_date", "left_anti")
        totals_now = keep.unionByName(totals_now)
    _replace_months(totals_now.checkpoint(eager=True), totals_path)


def stream_daily_sales(spark: SparkSession, landing: str, orders: DataFrame, out_dir: str,
                       checkpoint: str) -> DataFrame:
    """Fold landed order items into daily totals per purchase date, repeats once."""
    q = (read_landing(spark, landing, "order_items").writeStream
         .foreachBatch(lambda df, _batch_id: add_sales_batch(df, orders, out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(f"{out_dir}/daily").select("purchase_date", "items", "revenue", "freight")

