"""CSV sources: typed reads by column position, flat-file staging and manifest loads.

Files are UTF-8 with a header line and double-quoted fields whose inner
quotes are doubled; an empty unquoted field is NULL and a quoted empty
field is the empty string.  Spark's defaults (backslash escapes, one record
per physical line) would corrupt review text, so the quote character is its
own escape and multi-line records are enabled for tables whose text may
hold line breaks.  A multi-line file cannot be split, which is why only
those tables use it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import SOURCE_SCHEMAS
from starmart.sources.staging import stage
from starmart.sources.store import TableStore
from starmart.sources.tables import Sources

# Tables whose text fields may contain line breaks.
MULTILINE_TABLES = {"reviews"}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The CSV parser hands an unquoted empty field over as ``nullValue`` and a
# quoted empty field as ``emptyValue``; Spark then turns every value equal to
# ``nullValue`` into NULL.  With the default ``nullValue`` of "" a quoted
# empty string would become NULL too, so a marker no real field holds is used.
_NULL_MARKER = "\u0000starmart-null\u0000"

CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "mode": "FAILFAST", "nullValue": _NULL_MARKER, "emptyValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT, "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` (a file or folder) as ``table`` by column position, header skipped."""
    schema = SOURCE_SCHEMAS[table]
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    if table in MULTILINE_TABLES:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def load_flat_files(spark: SparkSession, files: dict[str, str], store: TableStore) -> DataFrame:
    """Stage the flat-file tables (payments, reviews, geolocation) from CSV,
    replacing their staging tables.  Returns (table_name, rows_loaded)."""
    sources = Sources({t: read_csv_table(spark, p, t) for t, p in files.items()}, origin="csv")
    counts = stage(spark, sources, store, list(files))
    return counts.select("table_name", F.col("rows_written").alias("rows_loaded"))


# -- damaged files --------------------------------------------------------------------------
_RECORD = "_record"


def read_csv_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """``table`` with a column ``_record``: the full text of records that don't fit its schema, else NULL."""
    options = CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RECORD,
                                  "columnPruning": "false"}  # with fewer columns, short records would pass
    reader = spark.read.schema(StructType([*SOURCE_SCHEMAS[table].fields]).add(_RECORD, "string")).options(**options)
    return reader.option("multiLine", str(table in MULTILINE_TABLES).lower()).csv(path)


def rejected_records(records: DataFrame, table: str) -> DataFrame:
    """Why each record of :func:`read_csv_records` that doesn't fit was rejected.

    Returns table_name, first_field, reason ('missing_fields', 'surplus_fields'
    or 'unconvertible'), column_name (the first one missing or unconvertible)
    and record.  An empty field is NULL and no reason to reject."""
    fields = SOURCE_SCHEMAS[table].fields
    texts = ", ".join(f"`{f.name}` string" for f in fields)
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("mode", "header", "encoding")}
    text = F.from_csv(F.col(_RECORD), texts, options)
    # Commas outside quotes separate fields.
    size = F.length(F.regexp_replace(F.regexp_replace(_RECORD, r'"(?:[^"]|"")*"', ""), "[^,]", "")) + 1
    wrong = F.coalesce(*[F.when(F.col("text")[f.name].isNotNull() & F.col(f.name).isNull(), f.name) for f in fields])
    missing = F.element_at(F.array(*[F.lit(f.name) for f in fields]), F.least(F.col("size") + 1, F.lit(len(fields))))
    short, long = F.col("size") < len(fields), F.col("size") > len(fields)
    first = F.coalesce(fields[0].name, F.col("text")[fields[0].name])
    return (records.where(F.col(_RECORD).isNotNull()).select("*", text.alias("text"), size.alias("size")).select(
        F.lit(table).alias("table_name"), first.alias("first_field"),
        F.when(short, "missing_fields").when(long, "surplus_fields").otherwise("unconvertible").alias("reason"),
        F.when(short, missing).when(~long, wrong).alias("column_name"), F.col(_RECORD).alias("record")))


def load_flat_files_with_rejects(spark: SparkSession, files: dict[str, str], store: TableStore) -> DataFrame:
    """Stage every good record of the files, and keep the others in tables ``<table>_rejects``.

    Staged and rejected records of all files replace the earlier ones together.  Returns the rejects."""
    rejects = []
    with store.together():
        for table, path in files.items():
            records = read_csv_records(spark, path, table)
            store.write(table, records.where(F.col(_RECORD).isNull()).drop(_RECORD))
            rejects.append(store.write(f"{table}_rejects", rejected_records(records, table)))
    return reduce(DataFrame.unionByName, rejects)


def read_manifest(spark: SparkSession, manifest_path: str) -> list[tuple[str, str]]:
    """(table, file) pairs of a manifest CSV with columns table_name, file, in file order.

    A manifest lists a handful of tables, so it is read to the driver."""
    rows = (spark.read.options(header="true", quote='"', escape='"').csv(manifest_path)
            .withColumn("_pos", F.monotonically_increasing_id()).orderBy("_pos").collect())
    return [(r["table_name"], r["file"]) for r in rows]


def load_manifest(spark: SparkSession, manifest_path: str, store: TableStore) -> DataFrame:
    """Load each listed CSV, in manifest order (parents first), replacing its
    table; then count rows.  A file that cannot be converted stops the load at
    that table; tables loaded before it stay loaded."""
    loaded = []
    for table, path in read_manifest(spark, manifest_path):
        store.write(table, read_csv_table(spark, path, table))
        loaded.append(table)
    counts = [(t, store.read(t).count()) for t in loaded]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
