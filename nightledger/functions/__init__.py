"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

They compile to JVM expressions, so they stay inside whole-stage codegen.
"""

from nightledger.functions.text import (
    clean_string,
    decode_flag,
    extract_number,
    flag_column_name,
    flag_name,
    is_json_string_array,
    keyword_flag,
    parse_currency,
    parse_json_list,
    sentinel_to_int,
    split_location,
    surrogate_key,
)

__all__ = [
    "clean_string", "decode_flag", "extract_number", "flag_column_name",
    "flag_name", "is_json_string_array", "keyword_flag", "parse_currency",
    "parse_json_list", "sentinel_to_int", "split_location", "surrogate_key",
]
