"""The raw exports: declared schemas and readers.

Parquet is the storage format of choice; CSV exports are read with a declared
schema (no inference pass) and strict header checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("host_since", T.TimestampNTZType()),
    T.StructField("host_location", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("accommodates", T.IntegerType()),
    T.StructField("bathrooms_text", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("beds", T.IntegerType()),
    T.StructField("price", T.StringType()),
    T.StructField("number_of_reviews", T.IntegerType()),
    T.StructField("first_review", T.DateType()),
    T.StructField("last_review", T.DateType()),
    T.StructField("review_scores_rating", T.DoubleType()),
    T.StructField("host_verifications", T.StringType()),
    T.StructField("last_scraped", T.DateType()),
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("available", T.StringType()),
    T.StructField("reservation_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("minimum_nights", T.IntegerType()),
    T.StructField("maximum_nights", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

# The calendar of multi-unit listings, which tells their units apart.
UNIT_CALENDAR_SCHEMA = T.StructType(
    [CALENDAR_SCHEMA["listing_id"], T.StructField("unit_id", T.LongType()), *CALENDAR_SCHEMA.fields[1:]])

AMENITY_CHANGES_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("change_at", T.TimestampNTZType()),
    T.StructField("amenities", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "listing_calendar": CALENDAR_SCHEMA,
    "unit_calendar": UNIT_CALENDAR_SCHEMA,
    "amenity_changes": AMENITY_CHANGES_SCHEMA,
}


def read_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one raw table stored as ``{base_dir}/{table}.parquet``.

    Only the declared columns are selected, so scans prune anything extra.
    """
    schema = RAW_SCHEMAS[table]
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def with_text_columns(schema: T.StructType, columns: list[str] | tuple[str, ...]) -> T.StructType:
    """The schema with the named columns pinned to text (e.g. currency cells
    or ids holding the word NULL), so loading keeps them exactly as written."""
    return T.StructType([T.StructField(f.name, T.StringType(), f.nullable) if f.name in columns
                         else f for f in schema.fields])


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Load CSV exports with a header by a declared schema.

    * No type inference: the schema is declared, which also saves a pass.
    * Quotes inside cells are doubled, so the escape character is '"'.
    * An empty unquoted cell is NULL, a quoted empty cell is ''.
    * Text cells are kept exactly: no trimming of leading or trailing spaces.
    * ``enforceSchema=False`` makes a header that does not match the declared
      column names fail the load instead of binding by position.
    * ``multi_line`` allows line breaks inside quoted cells; it makes each file
      unsplittable, so exports should be written as many moderate files.
    * Without a schema the column types are inferred, which costs an extra
      pass over the files; declare a schema for anything but exploration.
    """
    reader = spark.read
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return (reader
            .option("header", True)
            .option("enforceSchema", False)
            .option("escape", '"')
            .option("quote", '"')
            # An unquoted empty cell reaches Spark as the parser's null marker
            # and a quoted one as emptyValue; a marker no text cell holds
            # keeps the two apart (NULL versus '').
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(path))


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """Write a table as CSV exports the loader reads back exactly.

    The loader can't split a file, so a file gets at most ``rows_per_file`` rows.
    """
    (df.write.mode("errorifexists")
     .option("maxRecordsPerFile", rows_per_file)
     .option("header", True)
     .option("escape", '"')
     .option("quote", '"')
     .option("quoteAll", False)
     .option("nullValue", None)
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
     .csv(path))
    return path
