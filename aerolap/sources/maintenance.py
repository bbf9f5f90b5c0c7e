"""Jobs that validate, clean, lay out and extend the fact table.

Each writer uses Spark's commit protocol: output becomes visible only when the
whole job commits, so a failed run leaves no partial table behind, and a
target that already exists makes the job fail before it writes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap.operators.keys import distinct_rows
from aerolap.schema import ONTIME_COLUMN_NAMES, ONTIME_SCHEMA, REQUIRED_COLUMNS
from aerolap.session import (
    list_folder, path_exists, remove_own_folder, rename_folder, stored)
from aerolap.sources.tables import write_parquet

_KINDS = {
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "numeric": (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType),
    "string": (T.StringType,),
}


def column_report(schema: T.StructType) -> list[tuple[str, bool, str | None, bool]]:
    """(column, present, type name, usable) for every required column, from the schema."""
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for name, kind in REQUIRED_COLUMNS:
        dtype = types.get(name)
        usable = dtype is not None and isinstance(dtype, _KINDS[kind])
        out.append((name, dtype is not None, dtype.simpleString() if dtype else None, usable))
    return out


def require_ontime_columns(flights: DataFrame) -> None:
    """Raise ValueError when a required column is missing or has an unusable type."""
    bad = [(n, t) for n, present, t, usable in column_report(flights.schema) if not usable]
    if bad:
        detail = ", ".join(f"{n} ({t or 'missing'})" for n, t in bad)
        raise ValueError(f"fact table cannot be analysed; missing or unusable: {detail}")


def check_ontime_columns(flights: DataFrame, fail: bool = True) -> DataFrame:
    """One row per required column: presence, type, usability and NULL count.

    The NULL counts of all present columns come from one aggregate pass; the
    single result row is unpivoted with ``stack``.  With ``fail`` the call raises
    (before any scan) when a column is missing or unusable.
    """
    report = column_report(flights.schema)
    if fail:
        require_ontime_columns(flights)
    aggs = [F.count(F.when(F.col(n).isNull(), F.lit(1))).alias(f"_n{i}")
            for i, (n, present, _, _) in enumerate(report) if present]
    counts = flights.agg(*aggs) if aggs else flights.sparkSession.range(1).select()

    def lit_sql(v) -> str:
        if v is None:
            return "NULL"
        if isinstance(v, bool):
            return "true" if v else "false"
        return "'" + str(v).replace("'", "''") + "'"

    parts = []
    for i, (name, present, dtype, usable) in enumerate(report):
        nulls = f"_n{i}" if present else "CAST(NULL AS BIGINT)"
        parts.append(f"{lit_sql(name)}, {lit_sql(present)}, CAST({lit_sql(dtype)} AS STRING), "
                     f"{lit_sql(usable)}, {nulls}")
    stack = (f"stack({len(report)}, {', '.join(parts)}) "
             "AS (column_name, present, data_type, usable, null_rows)")
    return counts.selectExpr(stack)


def write_ontime_by_year(flights: DataFrame, target: str) -> DataFrame:
    """Write the facts as Parquet partitioned by Year; fail if ``target`` exists.

    A rebalance on Year lets adaptive execution size the write tasks from the
    data: each task writes one year's slice of about the advisory partition size,
    and a busy year is split over as many tasks as it needs instead of landing in
    one.  Rows are sorted by date within each task, so row groups carry tight date
    ranges for later filters.  Returns rows per year, read back from the written
    dataset.
    """
    spark = flights.sparkSession
    if path_exists(spark, target):
        raise FileExistsError(f"target already exists: {target}")
    laid_out = flights.hint("rebalance", "Year").sortWithinPartitions("Year", "FlightDate")
    write_parquet(laid_out, target, mode="errorifexists", partition_by=["Year"])
    return (spark.read.parquet(target).groupBy(F.col("Year").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows")))


def dedup_rows(flights: DataFrame) -> DataFrame:
    """One row per distinct row (every column equal, NULL equal to NULL).

    Only rows that may have a copy are shuffled.
    """
    return distinct_rows(flights)


def dedup_ontime_rows(flights: DataFrame, target: str) -> DataFrame:
    """Write the de-duplicated fact table to ``target`` and return it as written."""
    spark = flights.sparkSession
    write_parquet(dedup_rows(flights), target, mode="errorifexists")
    return spark.read.parquet(target).select(*flights.columns)


def new_rows_to_insert(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Distinct delivered rows that match no existing row (all columns, NULL equal NULL).

    Only existing rows on the delivered flight dates can match.  The delivered years,
    one value each, become a filter that skips the other years' files; a semi join then
    leaves only the rows of the delivered days.  Rows are compared by hash first, so only
    those that may have a copy are shuffled.
    """
    days = stored(delivered.select(F.col("Year").alias("_y"), F.col("FlightDate").alias("_d")).distinct(),
                  "delivered-days")
    years = [r[0] for r in days.select("_y").distinct().collect()]
    of_years = F.col("Year").isin([y for y in years if y is not None])
    if None in years:
        of_years = of_years | F.col("Year").isNull()
    old = existing.where(of_years).join(days, F.col("Year").eqNullSafe(F.col("_y"))
                                        & F.col("FlightDate").eqNullSafe(F.col("_d")), "left_semi")
    # Equal values have equal hashes only where their types are the same.
    alike = delivered.select(*[F.col(c).cast(existing.schema[c].dataType).alias(c)
                               for c in ONTIME_COLUMN_NAMES])
    return distinct_rows(alike, old)


DELIVERY = "delivery"


def create_table(flights: DataFrame, table_path: str) -> None:
    """Store ``flights`` as delivery 0 of a new table that later deliveries can be merged into.

    Every delivery is a folder ``delivery=<number>`` of the table, partitioned by Year.
    """
    write_parquet(flights.hint("rebalance", "Year"), f"{table_path.rstrip('/')}/{DELIVERY}=0",
                  partition_by=["Year"])


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of a table of deliveries, with the number of the delivery they came with."""
    schema = T.StructType([*ONTIME_SCHEMA.fields, T.StructField(DELIVERY, T.IntegerType())])
    return spark.read.schema(schema).parquet(table_path)


def delivery_numbers(spark: SparkSession, table_path: str) -> list[int]:
    """The deliveries that a table holds, in order."""
    prefix = DELIVERY + "="
    found = sorted(int(name[len(prefix):]) for name in list_folder(spark, table_path)
                   if name.startswith(prefix))
    if not found:
        raise ValueError(f"not a table of deliveries: {table_path}")
    return found


def merge_into_table(spark: SparkSession, table_path: str, delivered: DataFrame) -> DataFrame:
    """Add the delivered rows that the table does not hold yet; a rerun adds nothing.

    The table is one that ``create_table`` made, and one merge runs on it at a time.  The
    delivery is first staged in the shared scratch folder, so an extract is parsed once.
    The new rows are written to a folder of the table that readers skip, and renaming it
    makes all of them visible in one step: a merge that fails before leaves the table as
    it was.  (On object stores a rename is not one step.)  Returns one row: existing_rows,
    inserted_rows, skipped_rows (delivered rows not added: already present or repeated).
    """
    number = delivery_numbers(spark, table_path)[-1] + 1
    delivered = stored(delivered, "merge-delivery")
    existing = read_table(spark, table_path)
    existing_rows = existing.count()
    incoming = f"{table_path.rstrip('/')}/_incoming-{uuid.uuid4().hex[:12]}"
    write_parquet(new_rows_to_insert(existing, delivered), incoming, partition_by=["Year"])
    inserted_rows = spark.read.schema(ONTIME_SCHEMA).parquet(incoming).count()
    if inserted_rows:
        rename_folder(spark, incoming, f"{table_path.rstrip('/')}/{DELIVERY}={number}")
    else:
        remove_own_folder(spark, incoming)
    return spark.createDataFrame(
        [(existing_rows, inserted_rows, delivered.count() - inserted_rows)],
        "existing_rows bigint, inserted_rows bigint, skipped_rows bigint")


# Required-column report of the fact table as stored (all twelve columns present).
CHECK_ONTIME_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, true AS present, "
    f"'{'string' if kind == 'string' else ('double' if kind == 'numeric' else 'int')}' AS data_type, "
    f"true AS usable, CAST(count(*) - count({name}) AS BIGINT) AS null_rows FROM ontime"
    for name, kind in REQUIRED_COLUMNS)

# Rows per year of the year-partitioned copy.
WRITE_ONTIME_BY_YEAR_SQL = """
SELECT Year AS year, CAST(count(*) AS BIGINT) AS rows FROM ontime GROUP BY Year
"""

# The de-duplicated fact table.
DEDUP_ONTIME_ROWS_SQL = "SELECT DISTINCT * FROM ontime"
