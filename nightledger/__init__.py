"""nightledger: a Spark-native listings mart.

Turns raw listing, booking-calendar and amenity change-log exports into a
point-in-time-correct daily mart, answers business questions over it and
checks data quality, all as DataFrame plans that Catalyst optimizes.

Subpackages:
    functions  -- column expressions (text cleaning, parsing, names)
    operators  -- reusable DataFrame -> DataFrame building blocks
    sources    -- raw schemas, CSV/Parquet loading, table writing
    plans      -- the rental pipeline, analyses and quality checks
    streaming  -- incremental and streaming maintenance of the tables
"""

__version__ = "0.1.0"
