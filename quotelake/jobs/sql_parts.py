"""SQL fragments shared by the DuckDB statements of the jobs."""


def _path_part_sql(col: str, name: str) -> str:
    return f"regexp_extract('/' || {col}, '/{name}=([^/=]*)', 1)"


def capture_date_sql(col: str = "object_key") -> str:
    """DuckDB expression: the date named by a path's first year=, month=, day= segments."""
    y, m, d = (_path_part_sql(col, n) for n in ("year", "month", "day"))
    return f"make_date(CAST({y} AS INT), CAST({m} AS INT), CAST({d} AS INT))"


def nan_null_sql(expr: str) -> str:
    """DuckDB expression: NaN as NULL."""
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


CURRENT_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY capture_date, ticker
                               ORDER BY file_written_at DESC, object_key DESC) AS rn
  FROM (SELECT *, {capture_date_sql()} AS capture_date FROM raw_snapshots)
) WHERE rn = 1
"""
