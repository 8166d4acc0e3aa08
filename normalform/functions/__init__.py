"""Column expressions shared by the jobs."""

from normalform.functions.text import (
    breaks_length,
    fit_length,
    int32_or_null,
    is_int32_text,
    java_literal_regex,
    name_from_path,
    split_list,
    strict_date_or_null,
    strip_spaces,
)
from normalform.functions.images import row_json
from normalform.functions.lists import repeat_each, sorted_join

__all__ = [
    "breaks_length", "fit_length", "int32_or_null", "is_int32_text",
    "java_literal_regex", "name_from_path", "split_list",
    "strict_date_or_null", "strip_spaces", "row_json", "repeat_each",
    "sorted_join",
]
