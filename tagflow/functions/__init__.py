"""Column expressions: text cleanup, number parsing, labels, flags and vectors.

Every helper returns a ``pyspark.sql.Column`` built from built-in Spark SQL
functions, so it runs inside whole-stage code generation with no Python in
the data path.
"""

from tagflow.functions.text import java_trim, strip_quotes, normalize_text, remove_final_cr
from tagflow.functions.numbers import (
    parse_double,
    parse_int,
    parse_long,
    parse_range_bounds,
    clamp_negative,
    impute_sentinel,
    replace_missing_token,
    number_or_zero,
)
from tagflow.functions.labels import binary_label, multiclass_label, flag_equals, int_flag
from tagflow.functions.categories import bucket_right_closed, map_category, age_group
from tagflow.functions.vectors import split_tags, expand_tag_slots, tag_codes_vector

__all__ = [
    "java_trim",
    "strip_quotes",
    "normalize_text",
    "remove_final_cr",
    "parse_double",
    "parse_int",
    "parse_long",
    "parse_range_bounds",
    "clamp_negative",
    "impute_sentinel",
    "replace_missing_token",
    "number_or_zero",
    "binary_label",
    "multiclass_label",
    "flag_equals",
    "int_flag",
    "bucket_right_closed",
    "map_category",
    "age_group",
    "split_tags",
    "expand_tag_slots",
    "tag_codes_vector",
]
