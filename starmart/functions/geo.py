"""Geography: state codes to regions and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five regions and their state codes.
REGION_STATES: dict[str, list[str]] = {
    "North": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
    "Northeast": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Central-West": ["DF", "GO", "MT", "MS"],
    "Southeast": ["ES", "MG", "RJ", "SP"],
    "South": ["PR", "RS", "SC"],
}
UNKNOWN_REGION = "Unknown"
EARTH_RADIUS_KM = 6371.0


def state_region(state: str | Column) -> Column:
    """Region of a state code; anything else, NULL included, is 'Unknown'."""
    s = F.col(state) if isinstance(state, str) else state
    expr = None
    for region, states in REGION_STATES.items():
        cond = s.isin(*states)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(UNKNOWN_REGION))


def state_region_sql(state: str) -> str:
    """The same rule as :func:`state_region`, as a SQL expression over ``state``."""
    cases = " ".join(f"WHEN {state} IN ({', '.join(map(repr, states))}) THEN '{region}'"
                     for region, states in REGION_STATES.items())
    return f"CASE {cases} ELSE '{UNKNOWN_REGION}' END"


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
