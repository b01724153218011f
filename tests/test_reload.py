"""One warehouse takes extracts from several folders: keys stay, absent rows stay, reports see the new data."""

from pyspark.sql import functions as F

from starmart.plans import load, reports
from starmart.schemas import SOURCE_TABLES
from tests.helpers import data_dir


def test_second_extract_keeps_keys_and_reaches_reports(spark, tmp_path):
    first, second = data_dir("sf0.001"), str(tmp_path / "second")
    for table in SOURCE_TABLES:
        rows = spark.read.parquet(f"{first}/{table}.parquet")
        if table == "products":  # all but the first ten by id, and one made up for the test
            gone = [r[0] for r in rows.select("product_id").orderBy("product_id").limit(10).collect()]
            rows = rows.where(~F.col("product_id").isin(gone)).unionByName(
                rows.limit(1).withColumn("product_id", F.lit("0" * 32)))
        if table == "order_items":
            rows = rows.withColumn("price", (F.col("price") * 2).cast("decimal(10,2)"))
        rows.write.parquet(f"{second}/{table}.parquet")
    spark.conf.set("spark.starmart.warehouse", str(tmp_path / "warehouse"))
    try:
        load.full_warehouse_load(spark, first)
        before = {r["product_id"]: r["product_key"] for r in spark.table("dw.dim_product").collect()}
        revenue = reports.revenue_by_purchase_year(spark, first).collect()
        load.full_warehouse_load(spark, second)
        after = {r["product_id"]: r["product_key"] for r in spark.table("dw.dim_product").collect()}
        assert before.items() <= after.items() and len(after) == len(before) + 1
        assert reports.revenue_by_purchase_year(spark, second).collect() != revenue
    finally:
        spark.conf.unset("spark.starmart.warehouse")
