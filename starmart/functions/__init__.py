"""Column expressions: text cleansing, calendar keys, regions and distances.

All are native Spark expressions, so they stay inside whole-stage codegen."""

from starmart.functions.dates import date_key, day_diff, year_month
from starmart.functions.geo import great_circle_km, state_region
from starmart.functions.text import is_blank, normalize_text, upper_code
