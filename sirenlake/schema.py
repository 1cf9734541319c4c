"""Schemas of the dispatch tables and helpers to discover typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 28 columns of a dispatched-unit call record, in the order the dispatch
# system exports them.  A declared CSV schema binds fields by position, so the
# order is part of the feed format.
CALLS_SCHEMA = T.StructType(
    [
        T.StructField("CallNumber", T.IntegerType()),
        T.StructField("UnitID", T.StringType()),
        T.StructField("IncidentNumber", T.IntegerType()),
        T.StructField("CallType", T.StringType()),
        T.StructField("CallDate", T.StringType()),
        T.StructField("WatchDate", T.StringType()),
        T.StructField("CallFinalDisposition", T.StringType()),
        T.StructField("AvailableDtTm", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Zipcode", T.IntegerType()),
        T.StructField("Battalion", T.StringType()),
        T.StructField("StationArea", T.StringType()),
        T.StructField("Box", T.StringType()),
        T.StructField("OriginalPriority", T.StringType()),
        T.StructField("Priority", T.StringType()),
        T.StructField("FinalPriority", T.IntegerType()),
        T.StructField("ALSUnit", T.BooleanType()),
        T.StructField("CallTypeGroup", T.StringType()),
        T.StructField("NumAlarms", T.IntegerType()),
        T.StructField("UnitType", T.StringType()),
        T.StructField("UnitSequenceInCallDispatch", T.IntegerType()),
        T.StructField("FirePreventionDistrict", T.StringType()),
        T.StructField("SupervisorDistrict", T.StringType()),
        T.StructField("Neighborhood", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("RowID", T.StringType()),
        T.StructField("Delay", T.FloatType()),
    ]
)

CALL_COLUMNS = [f.name for f in CALLS_SCHEMA.fields]

# Blog posts stored one JSON object per line.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("First", T.StringType()),
        T.StructField("Last", T.StringType()),
        T.StructField("Url", T.StringType()),
        T.StructField("Published", T.StringType()),
        T.StructField("Hits", T.LongType()),
        T.StructField("Campaigns", T.ArrayType(T.StringType())),
    ]
)

REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("revenue", T.LongType()),
    ]
)

# Simple type names as ``DataFrame.dtypes`` reports them for 32-bit integers
# and 32-bit floats: the columns the dispatch scripts correlate.
INT_AND_FLOAT = ("int", "float")


def columns_of_type(df: DataFrame, dtypes=INT_AND_FLOAT) -> list[str]:
    """Names of the columns whose simple type name is in ``dtypes``, in schema order.

    Pass ``dtypes=None`` to keep every numeric column (byte to double and decimal).
    This reads only the schema; it runs no job.
    """
    if dtypes is None:
        return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def select_by_dtype(df: DataFrame, dtypes=INT_AND_FLOAT) -> DataFrame:
    """Keep the columns of the given simple types, in schema order."""
    return df.select(*columns_of_type(df, dtypes))
