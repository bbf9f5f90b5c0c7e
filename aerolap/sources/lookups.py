"""The code lookups, reduced to one description per code.

The raw lookups repeat some codes with different descriptions and repeat some
rows exactly.  Every analysis uses the smallest non-NULL description of a code
(by character code order, untouched), so joins never double a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_lookup(lookup: DataFrame, code_col: str = "Code",
                   desc_col: str = "Description") -> DataFrame:
    """One row per distinct code: ``code``, ``description``, ``variants``."""
    return lookup.groupBy(F.col(code_col).alias("code")).agg(
        F.min(desc_col).alias("description"),
        F.count_distinct(F.col(desc_col)).alias("variants"),
    )


def resolve_airport_lookup(airports: DataFrame) -> DataFrame:
    """Airport id (int) to one description."""
    return resolve_lookup(airports)


def resolve_carrier_lookup(carriers: DataFrame) -> DataFrame:
    """Carrier code (exact text, case and spaces kept) to one description."""
    return resolve_lookup(carriers)


# Resolved airport lookup, the same result in SQL.
RESOLVE_AIRPORT_LOOKUP_SQL = """
SELECT Code AS code, min(Description) AS description,
       CAST(count(DISTINCT Description) AS BIGINT) AS variants
FROM l_airport_id GROUP BY Code
"""

# Resolved carrier lookup, the same result in SQL.
RESOLVE_CARRIER_LOOKUP_SQL = """
SELECT Code AS code, min(Description) AS description,
       CAST(count(DISTINCT Description) AS BIGINT) AS variants
FROM l_unique_carriers GROUP BY Code
"""
