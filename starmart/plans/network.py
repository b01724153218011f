"""The marketplace as a network: buyer-seller components and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.operators.sketches import heavy_hitters
from starmart.sources.tables import read_sources

HEAVY_HITTER_SHARE = 0.005
HEAVY_HITTER_ERROR = 0.001


def buyer_seller_edges(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, seller) pairs linked by an order item, labelled 'p:' and 's:'."""
    return (items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .select(F.concat(F.lit("p:"), "customer_unique_id").alias("src"),
                    F.concat(F.lit("s:"), "seller_id").alias("dst"))
            .distinct())


def buyer_seller_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of buyers and sellers; component = smallest label in it."""
    src = read_sources(spark, source_dir, ["order_items", "order_headers", "customers"])
    edges = buyer_seller_edges(src["order_items"], src["order_headers"], src["customers"])
    return connected_components(edges).select(F.col("node").alias("node_label"), "component",
                                              "component_size")


BUYER_SELLER_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT 'p:' || c.customer_unique_id AS a, 's:' || i.seller_id AS b
  FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id WHERE i.seller_id IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, label) AS (
  SELECT a, a FROM u
  UNION
  SELECT u.b, reach.label FROM reach JOIN u ON u.a = reach.node),
comp AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT node AS node_label, component, count(*) OVER (PARTITION BY component) AS component_size
FROM comp"""


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least 0.5% of all order items, estimated in one pass
    within 0.1% of the item count."""
    items = read_sources(spark, source_dir, ["order_items"])["order_items"]
    return heavy_hitters(items, "product_id", HEAVY_HITTER_SHARE, HEAVY_HITTER_ERROR) \
        .withColumnRenamed("estimated_count", "estimated_items")
