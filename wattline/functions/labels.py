"""Labels and defaults used when rows are enriched and when views pick solar rows."""

from pyspark.sql import Column, functions as F

# The views count a production type as solar when its label contains "solar"
# in any case, anywhere (an ILIKE '%solar%' match); the code is never consulted.
SOLAR_PATTERN = "%solar%"

UNKNOWN_AREA_NAME = "Unknown"
MISSING_PSR_TYPE = "N/A"
UNKNOWN_GENERATION_TYPE = "Unknown/Other"
UNKNOWN_ZONE = "Unknown"


def is_solar(label: Column, pattern: str = SOLAR_PATTERN) -> Column:
    """True when the label contains the solar pattern in any case; NULL for a NULL label."""
    return label.ilike(pattern)


def psr_type_or_missing(psr_type: Column) -> Column:
    """Empty or NULL production code → 'N/A'; any other text is kept as is."""
    return F.when(psr_type.isNull() | (psr_type == ""), F.lit(MISSING_PSR_TYPE)).otherwise(psr_type)
