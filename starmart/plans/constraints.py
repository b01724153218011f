"""Constraints that the warehouse tables declare, and the check of a load against them.

Parquet tables enforce no keys, so each table's column types, required
columns, unique keys and references stand here, and a load checks its new
tables before any of them replaces an old one (:meth:`Warehouse.full_load`).

The check reads each table once, and only the columns concerned.  All values
are counted in one shuffle before they are compared, so a key that a third of
the rows share costs one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableRules:
    """What one table declares.  ``references`` maps a column to the table whose key it holds."""

    columns: str
    required: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...]
    references: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The surrogate key: the table's first column."""
        return self.columns.split()[0]

    def rules(self) -> list[tuple[str, str]]:
        """(rule, comma-joined columns) of every declared constraint."""
        return ([("not_null", c) for c in self.required] + [("unique", ",".join(k)) for k in self.unique]
                + [("reference", c) for c in self.references])


WAREHOUSE_TABLES = {
    "dim_date": TableRules(
        "date_key int, full_date date, year int, quarter_no int, quarter_name string, month_no int, month_name string, "
        "year_month string, day_of_month int, day_name string, week_of_year int, is_weekend int",
        ("date_key",), (("date_key",),)),
    "dim_payment": TableRules(
        "payment_key bigint, payment_type string", ("payment_key", "payment_type"), (("payment_key",), ("payment_type",))),
    "dim_order_status": TableRules(
        "status_key bigint, order_status string", ("status_key", "order_status"), (("status_key",), ("order_status",))),
    "dim_product": TableRules(
        "product_key bigint, product_id string, category_name_pt string, category_name_en string, name_length int, "
        "description_length int, photos_qty int, weight_g int, length_cm int, height_cm int, width_cm int, "
        "volume_cm3 bigint, weight_class string",
        ("product_key", "product_id"), (("product_key",), ("product_id",))),
    "dim_seller": TableRules(
        "seller_key bigint, seller_id string, zip_code_prefix string, city string, state string, region string, "
        "latitude double, longitude double",
        ("seller_key", "seller_id"), (("seller_key",), ("seller_id",))),
    "dim_customer": TableRules(
        "customer_key bigint, customer_unique_id string, zip_code_prefix string, city string, state string, region string, "
        "latitude double, longitude double, start_date date, end_date date, is_current int",
        ("customer_key", "customer_unique_id", "start_date", "is_current"), (("customer_key",),)),
    "fact_order_item": TableRules(
        "order_id string, order_item_id int, customer_key bigint, product_key bigint, seller_key bigint, payment_key bigint, "
        "status_key bigint, purchase_date_key int, delivered_date_key int, estimated_date_key int, price decimal(10,2), "
        "freight_value decimal(10,2), item_total decimal(11,2), payment_installments int, review_score int, "
        "delivery_days int, delivery_delay_days int, item_count int, is_first_item int",
        ("order_id", "order_item_id", "customer_key", "product_key", "seller_key", "payment_key", "status_key",
         "purchase_date_key", "delivered_date_key", "estimated_date_key", "price", "freight_value", "item_count", "is_first_item"),
        (("order_id", "order_item_id"),),
        {"customer_key": "dim_customer", "product_key": "dim_product", "seller_key": "dim_seller", "payment_key": "dim_payment",
         "status_key": "dim_order_status", "purchase_date_key": "dim_date", "delivered_date_key": "dim_date",
         "estimated_date_key": "dim_date"}),
    "fact_order_fulfillment": TableRules(
        "order_id string, customer_key bigint, status_key bigint, purchase_date_key int, approved_date_key int, "
        "carrier_date_key int, delivered_date_key int, estimated_date_key int, days_to_approve int, days_to_carrier int, "
        "days_carrier_to_customer int, days_total int",
        ("order_id",), (("order_id",),)),
}


class ConstraintError(ValueError):
    """A new table breaks a declared constraint; no table was replaced."""


def type_problems(name: str, df: DataFrame) -> list[str]:
    """Declared columns that ``df`` lacks or has with another type."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(WAREHOUSE_TABLES[name].columns)}
    return [f"{name}.{c}: {found.get(c, 'missing')}, declared {t}" for c, t in wanted.items() if found.get(c) != t]


def _values(df: DataFrame, rules: list[tuple[int, int, str, str]]) -> DataFrame:
    """(family, slot, value) for each row of ``df`` and each rule that its value counts for."""
    entries = []
    for family, slot, rule, columns in rules:
        held = [F.col(c) for c in columns.split(",")]
        missing = reduce(lambda a, b: a | b, [c.isNull() for c in held])
        value = F.concat_ws("|", *held)
        counts = missing if rule == "not_null" else ~missing
        entries.append(F.when(counts, F.struct(F.lit(family).alias("family"), F.lit(slot).alias("slot"), value.alias("value"))))
    return df.select(F.explode(F.array_compact(F.array(*entries))).alias("r")).select("r.*")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per constraint that the given tables declare, zeros included.

    ``not_null`` counts rows with NULL, ``unique`` non-NULL values that several
    rows hold, ``reference`` rows whose non-NULL value is missing from the
    table it refers to, which must be given too.

    A key and the references to it are one family: slot 0 counts a value's
    rows in the key, the other slots its rows in each reference.  So one
    grouping by value answers every rule, without a join."""
    rules = [(name, rule, columns) for name in tables for rule, columns in WAREHOUSE_TABLES[name].rules()]
    number, place, taken = {r: n for n, r in enumerate(rules)}, {}, {}
    for r in rules:
        family, slot = number[r], 0
        if r[1] == "reference":
            parent = WAREHOUSE_TABLES[r[0]].references[r[2]]
            family = number[parent, "unique", WAREHOUSE_TABLES[parent].key]
            slot = taken[family] = taken.get(family, 0) + 1
        place[r] = family, slot
    slots = range(1, max(taken.values(), default=0) + 1)
    held = reduce(DataFrame.unionAll, [
        _values(df, [(*place[r], *r[1:]) for r in rules if r[0] == name]) for name, df in tables.items()])
    counts = held.groupBy("family", "value").agg(*[F.count_if(F.col("slot") == k).alias(f"n{k}") for k in (0, *slots)])
    found = counts.groupBy("family").agg(
        F.sum("n0").alias("not_null"), F.count_if(F.col("n0") > 1).alias("unique"),
        *[F.sum(F.when(F.col("n0") == 0, F.col(f"n{k}"))).alias(f"orphans{k}") for k in slots])
    violations = F.when(F.col("rule") == "not_null", F.col("not_null")).when(F.col("rule") == "unique", F.col("unique"))
    for k in slots:
        violations = violations.when(F.col("slot") == k, F.col(f"orphans{k}"))
    listed = tables[rules[0][0]].sparkSession.createDataFrame(
        [(*place[r], *r) for r in rules], "family int, slot int, table_name string, rule string, column_names string")
    return listed.join(found, "family", "left").select(
        "table_name", "rule", "column_names", F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"))


def require_constraints(tables: dict[str, DataFrame]) -> None:
    """Raise ConstraintError if a table breaks a constraint that it declares.

    Only references to the calendar may be broken, by dates outside its range."""
    problems = [p for name, df in tables.items() for p in type_problems(name, df)]
    if not problems:
        for r in constraint_violations(tables).where("violations > 0").collect():
            if r.rule != "reference" or WAREHOUSE_TABLES[r.table_name].references[r.column_names] != "dim_date":
                problems.append(f"{r.table_name} {r.rule} ({r.column_names}): {r.violations}")
    if problems:
        raise ConstraintError("load refused, no table replaced: " + "; ".join(problems))
