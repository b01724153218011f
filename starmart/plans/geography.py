"""Zip-code geography: spelling variants, stray points and robust centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.geo import great_circle_km
from starmart.functions.text import compose_lower, strip_accents, unicode_fold
from starmart.plans.dimensions import zip_centroids
from starmart.plans.load import WAREHOUSE_DATABASE, publish_functions
from starmart.sources.tables import read_sources

# Bounding box of the country the marketplace serves (degrees).
COUNTRY_LAT = (-34.0, 6.0)
COUNTRY_LNG = (-74.0, -34.0)
FAR_FROM_CENTROID_KM = 50.0
ROBUST_RADIUS_KM = 25.0
ROBUST_MAX_ROUNDS = 50


def _geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_sources(spark, source_dir, ["geolocation"])["geolocation"]


def city_spelling_variants(geolocation: DataFrame) -> DataFrame:
    """Per zip: raw, normalised and accent-free distinct city spellings.

    Rows are first reduced to distinct (zip, city) pairs, so the Unicode
    folding (a vectorised pandas UDF) runs once per spelling, not per row."""
    pairs = (geolocation.where(F.col("geolocation_city").isNotNull())
             .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                      F.col("geolocation_city").alias("city"))
             .agg(F.count(F.lit(1)).alias("n")))
    folded = pairs.withColumn("norm", unicode_fold("city")).withColumn("bare", strip_accents("norm"))
    return (folded.groupBy("zip_code_prefix")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("raw_spellings"),
                 F.count_distinct("norm").alias("normalised_spellings"),
                 F.count_distinct("bare").alias("accentless_spellings"))
            .where(F.col("raw_spellings") > 1))


def city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zips whose geolocation city is spelled several ways, before and after normalising."""
    return city_spelling_variants(_geo(spark, source_dir))


CITY_NAME_VARIANTS_SQL = """
WITH p AS (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS c, count(*) AS n
           FROM geolocation WHERE geolocation_city IS NOT NULL GROUP BY 1, 2),
f AS (SELECT z, c, n, regexp_replace(lower(nfc_normalize(c)), '^\\s+|\\s+$', '', 'g') AS norm FROM p)
SELECT z AS zip_code_prefix, sum(n) AS rows, count(*) AS raw_spellings,
       count(DISTINCT norm) AS normalised_spellings,
       count(DISTINCT nfc_normalize(strip_accents(norm))) AS accentless_spellings
FROM f GROUP BY z HAVING count(*) > 1"""


def outlying_points(geolocation: DataFrame) -> DataFrame:
    """Points outside the country box, or farther than 50 km from their zip centroid.

    Centroids include every row, outliers too.  Points are reduced to
    distinct (zip, latitude, longitude) with row counts before the join."""
    centroids = zip_centroids(geolocation).select(
        "zip_code_prefix", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"))
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull()
                                & lat.isNotNull() & lng.isNotNull())
              .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                       lat.alias("latitude"), lng.alias("longitude"))
              .agg(F.count(F.lit(1)).alias("rows")))
    dist = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lng"))
    outside = ((F.col("latitude") < COUNTRY_LAT[0]) | (F.col("latitude") > COUNTRY_LAT[1])
               | (F.col("longitude") < COUNTRY_LNG[0]) | (F.col("longitude") > COUNTRY_LNG[1]))
    reason = (F.when(outside, F.lit("outside_country"))
              .when(F.col("distance_km") > FAR_FROM_CENTROID_KM, F.lit("far_from_centroid")))
    return (points.join(centroids, "zip_code_prefix").withColumn("distance_km", dist)
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("zip_code_prefix", "latitude", "longitude", "reason", "distance_km", "rows"))


def geolocation_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points outside the country or far from their zip centroid."""
    return outlying_points(_geo(spark, source_dir))


GEOLOCATION_OUTLIERS_SQL = """
WITH c AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS clat,
                  avg(geolocation_lng) AS clng FROM geolocation GROUP BY 1),
p AS (SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng,
             count(*) AS rows FROM geolocation
      WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
        AND geolocation_lng IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT p.*, 2 * 6371.0 * asin(least(1.0, sqrt(
              pow(sin((radians(c.clat) - radians(lat)) / 2), 2)
              + cos(radians(lat)) * cos(radians(c.clat)) * pow(sin((radians(c.clng) - radians(lng)) / 2), 2))))
              AS distance_km
      FROM p JOIN c ON c.z = p.z)
SELECT z AS zip_code_prefix, lat AS latitude, lng AS longitude,
       CASE WHEN lat < -34 OR lat > 6 OR lng < -74 OR lng > -34 THEN 'outside_country'
            ELSE 'far_from_centroid' END AS reason, distance_km, rows
FROM d WHERE lat < -34 OR lat > 6 OR lng < -74 OR lng > -34 OR distance_km > 50"""


def robust_centroids(geolocation: DataFrame, radius_km: float = ROBUST_RADIUS_KM,
                     max_rounds: int = ROBUST_MAX_ROUNDS) -> DataFrame:
    """Per-zip centroids that ignore stray points.

    Each round computes the mean of the kept points of every unfinished zip
    and drops the kept points farther than ``radius_km`` from it.  A zip
    finishes when a round drops nothing, or would drop every kept point (it
    then drops none), or after ``max_rounds`` centroids.  Points are
    distinct (zip, latitude, longitude) with row weights, so repeated rows
    count but cost one row; each round is a weighted aggregation and a join
    with one centroid per zip, and the unfinished points are checkpointed
    between rounds so the plan does not grow with the round count."""
    spark = geolocation.sparkSession
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (geolocation.where(lat.isNotNull() & lng.isNotNull())
              .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                       lat.alias("lat"), lng.alias("lng"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("kept", F.lit(True)))
    totals = points.groupBy("zip_code_prefix").agg(F.sum("n").alias("points"))
    finished: list[DataFrame] = []
    active = points.checkpoint(eager=True)
    for rnd in range(1, max_rounds + 1):
        kept_w = F.when(F.col("kept"), F.col("n")).otherwise(F.lit(0))
        cent = active.groupBy("zip_code_prefix").agg(
            (F.sum(F.col("lat") * kept_w) / F.sum(kept_w)).alias("c_lat"),
            (F.sum(F.col("lng") * kept_w) / F.sum(kept_w)).alias("c_lng"),
            F.sum(kept_w).alias("kept_n"))
        on = active["zip_code_prefix"].eqNullSafe(cent["zip_code_prefix"])
        scored = (active.join(cent, on).drop(cent["zip_code_prefix"])
                  .withColumn("far", F.col("kept") & (great_circle_km(
                      F.col("lat"), F.col("lng"), F.col("c_lat"), F.col("c_lng")) > radius_km)))
        per_zip = scored.groupBy("zip_code_prefix").agg(
            F.first("c_lat").alias("latitude"), F.first("c_lng").alias("longitude"),
            F.first("kept_n").alias("kept_n"),
            F.sum(F.when(F.col("far"), F.col("n")).otherwise(0)).alias("far_n")).checkpoint(eager=True)
        stop = (F.col("far_n") == 0) | (F.col("far_n") == F.col("kept_n")) | F.lit(rnd == max_rounds)
        kept_after = F.when((F.col("far_n") == F.col("kept_n")), F.col("kept_n")) \
            .otherwise(F.col("kept_n") - F.col("far_n"))
        finished.append(per_zip.where(stop).select(
            "zip_code_prefix", "latitude", "longitude", kept_after.alias("points_kept"),
            F.lit(rnd).alias("rounds")))
        going = per_zip.where(~stop).select("zip_code_prefix")
        if going.limit(1).count() == 0:
            break
        active = (scored.join(going, scored["zip_code_prefix"].eqNullSafe(going["zip_code_prefix"]),
                              "left_semi")
                  .select("zip_code_prefix", "lat", "lng", "n", (F.col("kept") & ~F.col("far")).alias("kept"))
                  .checkpoint(eager=True))
    done = finished[0]
    for f in finished[1:]:
        done = done.unionByName(f)
    on = done["zip_code_prefix"].eqNullSafe(totals["zip_code_prefix"])
    return (done.join(totals, on).select(
        done["zip_code_prefix"], "latitude", "longitude", F.col("points_kept").cast("bigint"),
        (F.col("points") - F.col("points_kept")).cast("bigint").alias("points_dropped"),
        F.col("rounds").cast("int")))


def robust_zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-zip centroids after repeatedly dropping points over 25 km from the centroid."""
    return robust_centroids(_geo(spark, source_dir))


# -- master data ------------------------------------------------------------------------------
def standard_cities(mentions: DataFrame) -> DataFrame:
    """One row per city and state with its most frequent clean spelling, from (city, state, origin) rows.

    Cities are the same if they differ only in case, spaces, Unicode form,
    accents or an ending like '/ sp'.  Counts per raw spelling come first, so
    the Unicode functions see each spelling once."""
    raw = (mentions.where("city is not null and state is not null").withColumn("state", F.upper("state")).groupBy("city", "state")
           .agg(*[F.count_if(F.col("origin") == t).alias(t) for t in ("customers", "sellers", "points")]))
    spaced = F.trim(F.regexp_replace(compose_lower("city"), r"(?U)\s+", " "))
    clean = raw.withColumn("city_name", F.regexp_replace(spaced, r" ?/ ?\p{L}{2}$", "")).withColumn("city_key", strip_accents("city_name"))
    per_name = clean.groupBy("city_key", "state", "city_name").agg(
        F.count(F.lit(1)).alias("spellings"), *[F.sum(t).alias(t) for t in ("customers", "sellers", "points")])
    best = F.min(F.struct(-(F.col("customers") + F.col("sellers") + F.col("points")), "city_name"))["city_name"]
    return per_name.groupBy("city_key", "state").agg(
        best.alias("city_name"), *[F.sum(t).alias(t) for t in ("spellings", "customers", "sellers", "points")])


def city_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master list of the cities that customers, sellers and geolocation name."""
    src = read_sources(spark, source_dir, ["customers", "sellers", "geolocation"])
    parts = [src[t].select(F.col(f"{c}_city").alias("city"), F.col(f"{c}_state").alias("state"), F.lit(origin).alias("origin"))
             for t, c, origin in (("customers", "customer", "customers"), ("sellers", "seller", "sellers"), ("geolocation", "geolocation", "points"))]
    return standard_cities(parts[0].unionAll(parts[1]).unionAll(parts[2]))


CITY_MASTER_SQL = r"""
WITH m AS (
  SELECT customer_city AS city, upper(customer_state) AS state, 'c' AS origin FROM customers
  UNION ALL SELECT seller_city, upper(seller_state), 's' FROM sellers
  UNION ALL SELECT geolocation_city, upper(geolocation_state), 'g' FROM geolocation),
n AS (
  SELECT *, regexp_replace(trim(regexp_replace(lower(nfc_normalize(city)), '\s+', ' ', 'g')), ' ?/ ?\p{L}{2}$', '') AS name
  FROM m WHERE city IS NOT NULL AND state IS NOT NULL),
k AS (SELECT *, nfc_normalize(strip_accents(name)) AS city_key, count(*) OVER (PARTITION BY strip_accents(name), state, name) AS n FROM n)
SELECT city_key, state, arg_min(name, (-n, name)) AS city_name, count(DISTINCT city) AS spellings,
       count(*) FILTER (WHERE origin = 'c') AS customers, count(*) FILTER (WHERE origin = 's') AS sellers,
       count(*) FILTER (WHERE origin = 'g') AS points
FROM k GROUP BY city_key, state"""


def state_region_function(spark: SparkSession, source_dir: str) -> DataFrame:
    """The states of customers and sellers with the region that the SQL function ``dw.state_region`` gives them."""
    src = read_sources(spark, source_dir, ["customers", "sellers"])
    publish_functions(spark)
    states = (src["customers"].select(F.upper("customer_state").alias("state"), F.lit(1).alias("customer"))
              .unionByName(src["sellers"].select(F.upper("seller_state").alias("state")), allowMissingColumns=True))
    return spark.sql(f"""
        SELECT state, {WAREHOUSE_DATABASE}.state_region(state) AS region, count(customer) AS customers,
               count(*) - count(customer) AS sellers
        FROM {{states}} GROUP BY state""", states=states)


STATE_REGION_FUNCTION_SQL = """
SELECT state, CASE WHEN state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'North'
                   WHEN state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Northeast'
                   WHEN state IN ('DF', 'GO', 'MT', 'MS') THEN 'Central-West'
                   WHEN state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Southeast'
                   WHEN state IN ('PR', 'RS', 'SC') THEN 'South' ELSE 'Unknown' END AS region,
       sum(c) AS customers, sum(s) AS sellers
FROM (SELECT upper(customer_state) AS state, 1 AS c, 0 AS s FROM customers
      UNION ALL SELECT upper(seller_state), 0, 1 FROM sellers) GROUP BY state"""
