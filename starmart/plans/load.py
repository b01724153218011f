"""The warehouse and its loads.

A :class:`Warehouse` is a folder of versioned tables (see
:class:`starmart.sources.store.TableStore`).  ``full_load`` runs the
dimension loads and then the item fact, each writing and committing its
table before the next step reads it.  Every step is idempotent (insert-if-
new, upserts keyed on business keys, a full rebuild of the fact), so a run
stopped at any point can simply be started again, and a rerun on unchanged
input changes no row and no key.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.geo import REGION_STATES, state_region_sql
from starmart.operators.compare import table_changes
from starmart.operators.merge import require_unique
from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.plans.constraints import constraint_violations, require_constraints
from starmart.session import shared_dir
from starmart.sources.store import TableStore
from starmart.sources.tables import Sources, read_sources

log = logging.getLogger(__name__)

DIMENSION_TABLES = ["dim_payment", "dim_order_status", "dim_product", "dim_seller",
                    "dim_customer"]
FACT_TABLE = "fact_order_item"
# Database whose views expose the committed warehouse tables to SQL.
WAREHOUSE_DATABASE = "dw"
FULFILLMENT_TABLE = "fact_order_fulfillment"
LOADED_TABLES = DIMENSION_TABLES + [FACT_TABLE]
# Columns by which rows of one table are the same row in a later load.
ROW_KEYS = {
    "dim_payment": ["payment_type"], "dim_order_status": ["order_status"], "dim_product": ["product_id"],
    "dim_seller": ["seller_id"], "dim_customer": dims.CUSTOMER_VERSION_KEY, FACT_TABLE: ["order_id", "order_item_id"]}


def publish_functions(spark: SparkSession, database: str = WAREHOUSE_DATABASE) -> None:
    """Create the views' database and its function ``state_region``, replacing an older one."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark)}/starmart/{database}.db'")
    spark.sql(f"CREATE OR REPLACE FUNCTION {database}.state_region(state STRING) RETURNS STRING RETURN {state_region_sql('state')}")


class FactGrainError(ValueError):
    """Two different source rows share an (order_id, order_item_id)."""


class Warehouse:
    """The star schema of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, self.root)

    # -- locating -------------------------------------------------------------------
    @classmethod
    def for_sources(cls, spark: SparkSession, sources: Sources, name: str = "") -> "Warehouse":
        """The warehouse that the sources' folder feeds.

        ``spark.starmart.warehouse`` names its folder; then every extract, from
        whatever folder, goes to this one warehouse.  Otherwise each source
        folder has its own under the shared folder.  Neither depends on the
        names of the input files, so keys and history outlast new extracts."""
        root = spark.conf.get("spark.starmart.warehouse", None)
        if not root:
            root = f"{shared_dir(spark)}/starmart/warehouse-{hashlib.sha1(sources.origin.encode()).hexdigest()[:16]}"
        return cls(spark, f"{root.rstrip('/')}/{name}" if name else root)

    # -- reads ----------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def fact(self) -> DataFrame:
        """The item fact with its contract columns (the month partition column dropped)."""
        return self.store.read(FACT_TABLE).select(*facts.FACT_COLUMNS)

    def calendar(self) -> DataFrame:
        if not self.store.has("dim_date"):
            self.store.write("dim_date", dims.build_dim_date(self.spark).coalesce(1))
        return self.store.read("dim_date")

    def constrained_tables(self) -> dict[str, DataFrame]:
        """The tables of a full load and the calendar, by name."""
        return {t: self.store.read(t) for t in ["dim_date", *LOADED_TABLES]}

    def is_loaded(self) -> bool:
        return all(self.store.has(t) for t in LOADED_TABLES)

    # -- loads ----------------------------------------------------------------------
    def load_dim_payment(self, sources: Sources) -> DataFrame:
        return self.store.write("dim_payment", dims.build_dim_payment(
            sources["payments"], self.store.read_or_none("dim_payment")))

    def load_dim_order_status(self, sources: Sources) -> DataFrame:
        return self.store.write("dim_order_status", dims.build_dim_order_status(
            sources["order_headers"], self.store.read_or_none("dim_order_status")))

    def load_dim_product(self, sources: Sources) -> DataFrame:
        return self.store.write("dim_product", dims.build_dim_product(
            sources["products"], sources["category_translation"],
            self.store.read_or_none("dim_product")))

    def centroids(self, sources: Sources) -> DataFrame:
        """Zip centroids, computed once per load and shared by seller and customer."""
        return self.store.write("geo_zip_centroid", dims.zip_centroids(sources["geolocation"]))

    def load_dim_seller(self, sources: Sources, centroids: DataFrame | None = None) -> DataFrame:
        centroids = centroids if centroids is not None else self.centroids(sources)
        return self.store.write("dim_seller", dims.build_dim_seller(
            sources["sellers"], centroids, self.store.read_or_none("dim_seller")))

    def load_dim_customer(self, sources: Sources, centroids: DataFrame | None = None) -> DataFrame:
        centroids = centroids if centroids is not None else self.centroids(sources)
        return self.store.write("dim_customer", dims.build_dim_customer(
            sources["customers"], sources["order_headers"], centroids,
            self.store.read_or_none("dim_customer")))

    def checked_items(self, sources: Sources) -> DataFrame:
        """Distinct items with their grain-conflict and NULL-money flags."""
        checked = facts.distinct_items(sources["order_items"])
        return checked.withColumn("_null_money", F.col("price").isNull() | F.col("freight_value").isNull())

    def fact_candidates(self, sources: Sources) -> DataFrame:
        """The candidates of :meth:`build_fact`, written once without becoming a
        table of the warehouse, so the checks, the loss counts and the fact
        read them instead of each repeating the joins."""
        name = f"{FACT_TABLE}_candidates"
        return self.store.staged(name, self.store.stage(name, self.build_fact(self.checked_items(sources), sources)))

    def build_fact(self, checked: DataFrame, sources: Sources) -> DataFrame:
        """Fact candidates over the written dimensions: every checked item with
        ``_lost`` (the first missing reference) and its flags."""
        lookups = facts.order_lookups(
            sources["order_headers"], sources["customers"], self.table("dim_customer"),
            self.table("dim_order_status"), self.table("dim_payment"), sources["payments"],
            sources["reviews"])
        return facts.item_fact_candidates(checked, lookups, self.table("dim_product"),
                                          self.table("dim_seller"))

    @staticmethod
    def _clean() -> F.Column:
        return ~F.col("_conflict") & ~F.col("_null_money")

    def _fact_rows(self, candidates: DataFrame) -> DataFrame:
        return (candidates.where(self._clean() & F.col("_lost").isNull())
                .drop("_lost", "_conflict", "_null_money")
                .withColumn(facts.FACT_PARTITION, facts.purchase_month()))

    @classmethod
    def _require_one_row_per_key(cls, candidates: DataFrame) -> dict:
        """Counts of distinct, quarantined and lost items by reason; raises FactGrainError on a conflict."""
        clean = cls._clean()
        counts = candidates.agg(F.count(F.lit(1)).alias("distinct_items"),
                                F.count_if(F.col("_conflict")).alias("conflicts"),
                                F.count_if(~F.col("_conflict") & F.col("_null_money")).alias("quarantined"),
                                *[F.count_if(clean & (F.col("_lost") == r)).alias(r) for r in facts.ITEM_LOSS_REASONS]
                                ).first().asDict()
        if counts["conflicts"]:
            raise FactGrainError(
                f"{counts['conflicts']} (order_id, order_item_id) keys hold different rows; "
                "the fact is not replaced")
        return counts

    def load_fact(self, sources: Sources) -> DataFrame:
        """Rebuild the item fact; replace the current one only after its checks pass.

        Exact repeats count once; two different rows sharing a key fail the
        load before the fact is written, keeping the previous one.  Items
        with a NULL price or freight are quarantined, and items lost to a
        missing order, customer, customer version, product or seller are
        counted in a load report."""
        candidates = self.fact_candidates(sources)
        counts = self._require_one_row_per_key(candidates)
        # Rebalance so each month is written as a few well-sized files.
        self.store.write(FACT_TABLE, self._fact_rows(candidates).hint("rebalance", facts.FACT_PARTITION),
                         partition_by=[facts.FACT_PARTITION])
        # No key holds different rows, so items with a NULL amount can be found before copies are dropped.
        self.store.write("fact_order_item_quarantine", facts.distinct_items(
            sources["order_items"].where(F.col("price").isNull() | F.col("freight_value").isNull())).drop("_conflict"))
        report = [("distinct_items", counts["distinct_items"]),
                  ("quarantined_null_money", counts["quarantined"])]
        report += [(r, counts[r]) for r in facts.ITEM_LOSS_REASONS]
        self.store.write("fact_order_item_load_report", self.spark.createDataFrame(
            report, "measure string, items bigint").coalesce(1))
        return self.fact()

    def full_load(self, sources: Sources, publish: bool = False) -> DataFrame:
        """Payment, status, product, seller and customer dimensions, then the fact.

        All tables become current together, after they have passed the
        constraints they declare; a load that fails leaves every table as it
        was.  Returns one row per written table with its row count (unknown
        rows included).  ``publish`` points the SQL views at this warehouse."""
        with self.store.together():
            self.calendar()
            self.load_dim_payment(sources)
            self.load_dim_order_status(sources)
            self.load_dim_product(sources)
            centroids = self.centroids(sources)
            self.load_dim_seller(sources, centroids)
            self.load_dim_customer(sources, centroids)
            self.load_fact(sources)
            require_constraints(self.constrained_tables())
        if publish:
            self.publish()
        return self.row_counts()

    def publish(self, database: str = WAREHOUSE_DATABASE) -> list[str]:
        """Expose every committed table as a view ``<database>.<table>`` over its
        current version, so SQL users can query the warehouse by name, with the
        function ``<database>.state_region`` beside them.  Views are replaced
        after each load, so they always name committed files."""
        spark = self.spark
        publish_functions(spark, database)
        names = []
        for table in sorted(self.store.versions()):
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS "
                      f"SELECT * FROM parquet.`{self.store.path(table)}`")
            names.append(f"{database}.{table}")
        return names

    def row_counts(self) -> DataFrame:
        """Rows of each loaded table, counted in one job from the Parquet metadata."""
        counts = [self.store.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                  for t in LOADED_TABLES]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return self.spark.createDataFrame(out.collect(), "table_name string, row_count bigint")

    def changes_since(self, versions: dict[str, int]) -> DataFrame:
        """What changed in each loaded table since the given committed versions
        (:meth:`TableStore.versions`): rows before and after, added, changed, removed."""
        return reduce(DataFrame.unionByName, [
            table_changes(self.store.staged(t, versions[t]), self.store.read(t), keys, t) for t, keys in ROW_KEYS.items()])

    def compare_counts(self, expected: DataFrame) -> DataFrame:
        """``expected`` (table_name, expected) with each table's actual row_count and the difference.

        Unknown rows don't count; a table that isn't loaded has a NULL count."""
        seeded = {"dim_payment": "payment_key", "dim_order_status": "status_key"}
        counts = []
        for t in LOADED_TABLES:
            rows = self.table(t).where(F.col(seeded[t]) != dims.UNKNOWN_KEY) if t in seeded else self.table(t)
            counts.append(rows.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
        return (expected.join(reduce(DataFrame.unionByName, counts), "table_name", "left")
                .select("table_name", "row_count", F.col("expected").cast("bigint").alias("expected"),
                        (F.col("row_count") - F.col("expected")).cast("bigint").alias("difference")))

    # -- lifecycle snapshot -----------------------------------------------------------
    def upsert_fulfillment(self, orders: DataFrame) -> DataFrame:
        """Upsert the order-lifecycle snapshot from order headers (its own job,
        outside the full load).  New statuses are first added to the status
        dimension, so every status of the input has a key.  An order id held by
        several rows stops the run before anything is written."""
        require_unique(orders, ["order_id"], "order_headers")
        status = self.store.write("dim_order_status", dims.build_dim_order_status(
            orders, self.store.read_or_none("dim_order_status")))
        return self.store.write(FULFILLMENT_TABLE, facts.upsert_fulfillment(
            self.store.read_or_none(FULFILLMENT_TABLE), orders, status))

    # -- month refresh ----------------------------------------------------------------
    def refresh_fact_months(self, extract: Sources) -> DataFrame:
        """Rebuild the fact rows of the purchase months an extract holds and
        replace only those month partitions of the current fact."""
        candidates = self.fact_candidates(extract)
        self._require_one_row_per_key(candidates)
        fact = self._fact_rows(candidates)
        self.store.overwrite_partitions(FACT_TABLE, fact.hint("rebalance", facts.FACT_PARTITION),
                                        [facts.FACT_PARTITION])
        return self.store.read(FACT_TABLE)


_LOAD_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOAD_LOCKS.setdefault(root, threading.Lock())


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of the extract in ``source_dir``, loading it if it is not loaded yet.

    Jobs running in threads of one application share the load instead of
    writing the same folder at once."""
    sources = read_sources(spark, source_dir)
    wh = Warehouse.for_sources(spark, sources)
    if wh.is_loaded():
        return wh
    with _lock_for(wh.root):
        wh = Warehouse.for_sources(spark, sources)
        if not wh.is_loaded():
            wh.full_load(sources, publish=True)
    return wh


def publish_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse of ``source_dir`` if needed and publish its tables as
    views in the ``dw`` database; one row per view with its row count."""
    wh = loaded_warehouse(spark, source_dir)
    views = wh.publish()
    counts = [spark.table(v).agg(F.lit(v).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
              for v in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# -- jobs: (spark, source folder) -> DataFrame ---------------------------------------------
def full_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole load on the extract in ``source_dir``; one row per written table."""
    sources = read_sources(spark, source_dir)
    return Warehouse.for_sources(spark, sources).full_load(sources, publish=True)


def fact_order_item_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the item fact (after the dimensions, loading them if needed)."""
    sources = read_sources(spark, source_dir)
    wh = Warehouse.for_sources(spark, sources)
    if not all(wh.store.has(t) for t in DIMENSION_TABLES):
        wh.full_load(sources, publish=True)
        return wh.fact()
    return wh.load_fact(sources)


def dim_payment_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add new normalised payment types to the payment dimension and return it."""
    sources = read_sources(spark, source_dir, ["payments"])
    return Warehouse.for_sources(spark, sources).load_dim_payment(sources)


def dim_order_status_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add new normalised order statuses to the status dimension and return it."""
    sources = read_sources(spark, source_dir, ["order_headers"])
    return Warehouse.for_sources(spark, sources).load_dim_order_status(sources)


def dim_product_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the product dimension (translated category, volume, weight class) and return it."""
    sources = read_sources(spark, source_dir, ["products", "category_translation"])
    return Warehouse.for_sources(spark, sources).load_dim_product(sources)


def dim_seller_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the seller dimension (cleaned city and state, region, centroid) and return it."""
    sources = read_sources(spark, source_dir, ["sellers", "geolocation"])
    return Warehouse.for_sources(spark, sources).load_dim_seller(sources)


def dim_customer_scd2_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the dated customer versions of the orders into the Type 2 dimension and return it."""
    sources = read_sources(spark, source_dir, ["customers", "order_headers", "geolocation"])
    return Warehouse.for_sources(spark, sources).load_dim_customer(sources)


def geo_zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean coordinate and point count per zip prefix."""
    return dims.zip_centroids(read_sources(spark, source_dir, ["geolocation"])["geolocation"])


def primary_payment_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's largest single payment row: type, installments and value."""
    return facts.primary_payment(read_sources(spark, source_dir, ["payments"])["payments"])


def latest_review_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's latest review: id and score."""
    return facts.latest_review(read_sources(spark, source_dir, ["reviews"])["reviews"])


def delivery_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order delivery days, days past the promise and late flag."""
    return facts.delivery_measures(read_sources(spark, source_dir, ["order_headers"])["order_headers"])


def fact_order_fulfillment_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the orders into the lifecycle snapshot and return it."""
    sources = read_sources(spark, source_dir, ["order_headers"])
    wh = Warehouse.for_sources(spark, sources, name="fulfillment")
    return wh.upsert_fulfillment(sources["order_headers"])


def warehouse_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every constraint of the warehouse tables with the number of rows or values that break it."""
    sources = read_sources(spark, source_dir)
    tables = loaded_warehouse(spark, source_dir).constrained_tables()
    snapshot = Warehouse.for_sources(spark, sources, name="fulfillment")
    if not snapshot.store.has(FULFILLMENT_TABLE):
        snapshot.upsert_fulfillment(sources["order_headers"])
    return constraint_violations(tables | {FULFILLMENT_TABLE: snapshot.table(FULFILLMENT_TABLE)})


def dim_date_build(spark: SparkSession, source_dir: str | None = None) -> DataFrame:
    """The calendar dimension over its default range, with the unknown row."""
    return dims.build_dim_date(spark)


# -- reference SQL ----------------------------------------------------------------------------
# The first load of the warehouse stated in plain SQL (DuckDB dialect) over
# the nine raw tables, as common table expressions that the reference SQL of
# the marts and reports build on.  Keys of a first load are the rank of the
# business key, which is what ``assign_surrogate_keys`` gives.

GEO_ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS latitude,
       avg(geolocation_lng) AS longitude, count(*) AS points
FROM geolocation GROUP BY geolocation_zip_code_prefix"""
DELIVERY_MEASURES_SQL = """
SELECT order_id,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay_days,
       CASE WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                           CAST(order_delivered_customer_date AS DATE)) > 0 THEN 1 ELSE 0 END AS is_late
FROM order_headers"""
FACT_ORDER_FULFILLMENT_UPSERT_SQL = """
WITH status AS (
  SELECT CAST(-1 AS BIGINT) AS status_key, 'unknown' AS order_status
  UNION ALL
  SELECT row_number() OVER (ORDER BY t), t
  FROM (SELECT DISTINCT lower(trim(order_status)) AS t FROM order_headers
        WHERE order_status IS NOT NULL) x WHERE t <> 'unknown')
SELECT o.order_id, CAST(NULL AS BIGINT) AS customer_key, s.status_key,
       coalesce(CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER), -1) AS purchase_date_key,
       coalesce(CAST(strftime(o.order_approved_at, '%Y%m%d') AS INTEGER), -1) AS approved_date_key,
       coalesce(CAST(strftime(o.order_delivered_carrier_date, '%Y%m%d') AS INTEGER), -1) AS carrier_date_key,
       coalesce(CAST(strftime(o.order_delivered_customer_date, '%Y%m%d') AS INTEGER), -1) AS delivered_date_key,
       coalesce(CAST(strftime(o.order_estimated_delivery_date, '%Y%m%d') AS INTEGER), -1) AS estimated_date_key,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_approved_at AS DATE)) AS INTEGER) AS days_to_approve,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_carrier_date AS DATE)) AS INTEGER) AS days_to_carrier,
       CAST(date_diff('day', CAST(o.order_delivered_carrier_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS days_carrier_to_customer,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS days_total
FROM order_headers o LEFT JOIN status s ON s.order_status = rtrim(lower(o.order_status))"""


# -- scenarios over a fresh warehouse ------------------------------------------------------------
def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder under the shared folder."""
    import uuid
    return Warehouse(spark, f"{shared_dir(spark)}/starmart/runs/{label}-{uuid.uuid4().hex[:12]}")


def second_load_changes(spark: SparkSession, first: Sources, second: Sources) -> DataFrame:
    """Load ``first`` then ``second`` into one new warehouse and report what the second load changed."""
    wh = fresh_warehouse(spark, "load-changes")
    wh.full_load(first)
    before = dict(wh.store.versions())
    wh.full_load(second)
    return wh.changes_since(before)


class KeyDriftError(AssertionError):
    """A surrogate key changed between loads."""


def reload_history(spark: SparkSession, first: Sources, second: Sources,
                   wh: Warehouse | None = None) -> DataFrame:
    """Load ``first`` then ``second`` into one warehouse and report, per
    customer version after both loads, whether it existed after the first
    load and whether it kept its key.  Product and seller keys must also
    survive the reload; a changed key raises :class:`KeyDriftError`."""
    wh = wh or fresh_warehouse(spark, "reload")
    wh.full_load(first)
    before = {t: wh.table(t).checkpoint(eager=True) for t in ["dim_customer", "dim_product", "dim_seller"]}
    wh.full_load(second)
    for table, key, bk in [("dim_product", "product_key", ["product_id"]),
                           ("dim_seller", "seller_key", ["seller_id"])]:
        moved = (before[table].select(*bk, F.col(key).alias("_old"))
                 .join(wh.table(table).select(*bk, key), bk)
                 .where(F.col("_old") != F.col(key)).limit(1).count())
        if moved:
            raise KeyDriftError(f"{table}: a {key} changed between loads")
    vk = dims.CUSTOMER_VERSION_KEY
    old = before["dim_customer"].select(*[F.col(c).alias(f"_o_{c}") for c in vk],
                                        F.col("customer_key").alias("_old_key"))
    cur = wh.table("dim_customer")
    on = None
    for c in vk:
        cond = cur[c].eqNullSafe(old[f"_o_{c}"])
        on = cond if on is None else on & cond
    joined = cur.join(old, on, "left")
    in_first = F.col("_old_key").isNotNull()
    return joined.select(*vk, "start_date", "end_date", "is_current", in_first.alias("in_first_load"),
                         F.when(in_first, F.col("_old_key") == F.col("customer_key")).alias("key_kept"))


def month_refresh_summary(spark: SparkSession, sources: Sources, extract: Sources,
                          wh: Warehouse | None = None) -> DataFrame:
    """Load the warehouse, refresh the fact months held by ``extract`` in place,
    and report items and revenue per stored purchase month."""
    wh = wh or fresh_warehouse(spark, "month-refresh")
    wh.full_load(sources)
    fact = wh.refresh_fact_months(extract)
    return (fact.groupBy(F.col(facts.FACT_PARTITION).cast("int").alias("yyyymm"))
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(20,2)").alias("revenue")))


def partial_extract_violations(spark: SparkSession, full: Sources, partial: Sources,
                               wh: Warehouse | None = None) -> DataFrame:
    """Load the customer dimension from ``full``, merge ``partial`` into it, and
    list people left without exactly one current version."""
    from starmart.plans.checks import current_version_violations
    wh = wh or fresh_warehouse(spark, "partial-extract")
    centroids = wh.centroids(full)
    wh.load_dim_customer(full, centroids)
    return current_version_violations(wh.load_dim_customer(partial, centroids))
