"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

S, I, L, D, TS, DT, B = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
)
MEASURE = T.DecimalType(18, 6)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GRID_AREAS = _struct(("country", S), ("country_name", S), ("bidding_zone", S))
PRODUCTION_TYPES = _struct(("psr_type", S), ("generation_type", S))
RUN_HISTORY = _struct(
    ("run_id", L), ("run_date", DT), ("task", S), ("try_number", I), ("state", S),
    ("started_at", TS), ("ended_at", TS),
)
FETCH_RESPONSES = _struct(
    ("response_id", L), ("run_date", DT), ("dataset", S), ("country", S), ("attempt", I),
    ("requested_at", TS), ("status", I), ("error", S), ("path", S), ("body", S),
)
PARSED_POINTS = _struct(
    ("run_date", DT), ("path", S), ("line_no", I), ("country", S), ("bidding_zone", S),
    ("type", S), ("psr_type", S), ("start_time", S), ("resolution", S), ("position", I),
    ("value", D),
)
ENERGY_GENERATION = _struct(
    ("id", L), ("country", S), ("country_name", S), ("type", S), ("bidding_zone", S),
    ("psr_type", S), ("generation_type", S), ("start_time", TS), ("resolution", S),
    ("position", I), ("quantity_mw", MEASURE), ("ingested_at", TS),
)
ENERGY_PRICES = _struct(
    ("id", L), ("country", S), ("country_name", S), ("type", S), ("bidding_zone", S),
    ("start_time", TS), ("resolution", S), ("position", I), ("price_eur", MEASURE),
    ("ingested_at", TS),
)

# Rows flattened from one market document: one per valued Point.
DOCUMENT_POINTS = _struct(
    ("path", S), ("run_date", DT), ("series_idx", I), ("point_idx", I), ("country", S),
    ("bidding_zone", S), ("type", S), ("psr_type", S), ("start_time", S),
    ("resolution", S), ("position", I), ("value", D),
)

TABLES = {
    "grid_areas": GRID_AREAS,
    "production_types": PRODUCTION_TYPES,
    "run_history": RUN_HISTORY,
    "fetch_responses": FETCH_RESPONSES,
    "parsed_points": PARSED_POINTS,
    "energy_generation": ENERGY_GENERATION,
    "energy_prices": ENERGY_PRICES,
}

# Unique keys of the two fact tables.
GENERATION_KEY = ["country", "psr_type", "start_time", "position"]
PRICE_KEY = ["country", "start_time", "position"]
