"""Readers and writers: delivery lines, configuration files, tables and result files."""

from tagflow.sources.tables import load_table, drop_header_rows, HEADER_MARKER
from tagflow.sources.lines import (
    split_fields,
    split_lines,
    is_header_line,
    is_blank_line,
    drop_header_lines,
    name_fields,
    read_text_lines,
)
from tagflow.sources.config import (
    SpecLine,
    parse_feature_spec,
    load_feature_spec,
    parse_fixed_tags,
    parse_tag_dictionary,
    parse_range_values,
    load_column_names,
)

__all__ = [
    "load_table",
    "drop_header_rows",
    "HEADER_MARKER",
    "split_fields",
    "split_lines",
    "is_header_line",
    "is_blank_line",
    "drop_header_lines",
    "name_fields",
    "read_text_lines",
    "SpecLine",
    "load_feature_spec",
    "parse_range_values",
    "load_column_names",
]
