"""DataFrame operators: each takes a DataFrame and returns a new one."""

from tablekit.operators.apply import map_column, map_rows
from tablekit.operators.classify import bucketize, classify
from tablekit.operators.columns import (drop_columns, extract_year, parse_datetime, rename_columns,
                                        select_columns, select_positions, split_token,
                                        with_conditional, with_constant, with_product)
from tablekit.operators.filters import (filter_all, filter_compare, filter_contains,
                                        filter_excluding_chars, filter_expr, filter_isin)
from tablekit.operators.ordering import head, sample_n, sort_rows, top_k
from tablekit.operators.positions import exact_quantiles, with_row_index
from tablekit.operators.rows import (apply_corrections, latest_per_key, row_keys, rows_by_label,
                                     rows_by_position, rows_by_range, set_key, set_value)

__all__ = [
    "map_column", "map_rows", "bucketize", "classify", "drop_columns", "extract_year",
    "parse_datetime", "rename_columns", "select_columns", "select_positions", "split_token",
    "with_conditional", "with_constant", "with_product", "filter_all", "filter_compare",
    "filter_contains", "filter_excluding_chars", "filter_expr", "filter_isin", "head", "sample_n",
    "sort_rows", "top_k", "exact_quantiles", "with_row_index",
     "apply_corrections",
    "latest_per_key", "row_keys", "rows_by_label", "rows_by_position", "rows_by_range",
    "set_key", "set_value",
]
