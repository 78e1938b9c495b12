"""Builders for the expected-result SQL (DuckDB dialect) of the summary jobs."""

from __future__ import annotations


def describe_sql(table: str, columns: list[str]) -> str:
    """count, mean, sample std, min, interpolated quartiles and max; NaN counts as missing."""
    parts = []
    for c in columns:
        v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v})::BIGINT AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {table}")
    return "\nUNION ALL\n".join(parts)


def profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Position, name, type, non-missing count and row count of each column."""
    parts = []
    for i, (c, t) in enumerate(columns):
        nn = f"count(CASE WHEN NOT isnan({c}) THEN 1 END)" if t == "double" else f"count({c})"
        parts.append(f"SELECT {i}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, "
                     f"{nn}::BIGINT AS non_null, count(*)::BIGINT AS rows FROM {table}")
    return "\nUNION ALL\n".join(parts)
