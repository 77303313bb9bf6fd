"""Shared query builders for the DuckDB SQL equivalents of the jobs. They favor readability over performance."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from lendscope.sources.schemas import TABLE_SCHEMAS, ID_COLUMNS

UTILIZATION = "amt_balance / CASE amt_credit_limit_actual WHEN 0 THEN 1 ELSE amt_credit_limit_actual END"
MISSING_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
STATISTICS = """avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
    quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value"""


def table(name: str) -> str:
    """Build a subquery that reads a table and replaces NaN with null."""
    columns = (
        f"if(isnan({c}), NULL, {c}) AS {c}" if dtype == "double" else c
        for c, dtype in TABLE_SCHEMAS[name].items()
    )
    return f"(SELECT {', '.join(columns)} FROM {name})"


def numbers(name: str, exclude: Collection[str] = ID_COLUMNS) -> list[str]:
    """Return the names of a table's numeric columns, except those in ``exclude``."""
    return [
        column
        for column, dtype in TABLE_SCHEMAS[name].items()
        if dtype != "string" and column not in exclude
    ]


def string_columns(name: str) -> list[str]:
    """Return the names of a table's string columns."""
    return [
        column for column, dtype in TABLE_SCHEMAS[name].items() if dtype == "string"
    ]


def union(queries: Iterable[str]) -> str:
    """Combine the queries into a ``UNION ALL`` subquery."""
    return "(" + "\nUNION ALL ".join(f"({query})" for query in queries) + ")"


def unpivot_sql(
    source: str,
    measures: Mapping[str, str] | Iterable[str],
    name_col: str,
    dtype: str = "DOUBLE",
) -> str:
    """Unpivot ``source`` to long format, with each measure's name in ``name_col`` and its value in ``v``."""
    measures = (
        measures if isinstance(measures, Mapping) else {name: name for name in measures}
    )
    names = ", ".join(f"'{name}'" for name in measures)
    values = ", ".join(f"({value})::{dtype}" for value in measures.values())
    return f"(SELECT *, unnest([{names}]) AS {name_col}, unnest([{values}]) AS v FROM {source})"


def histogram_sql(source: str, by: str) -> str:
    """Build an equal-width histogram query. ``source`` needs the ``by`` columns, value ``v`` and bin count ``bins``."""
    return f"""
    WITH present AS (SELECT {by}, v, bins FROM {source} WHERE v IS NOT NULL),
    extent AS (
        SELECT {by}, bins, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM present GROUP BY ALL),
    counted AS (
        SELECT {by}, least(floor((v - lo) * bins / (hi - lo)), bins - 1)::INT AS bin, count(*) AS n
        FROM present JOIN extent USING ({by}, bins) GROUP BY ALL)
    SELECT {by}, bin, lo + bin * (hi - lo) / bins AS lower_edge, lo + (bin + 1) * (hi - lo) / bins AS upper_edge,
        coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM extent) LEFT JOIN counted USING ({by}, bin)"""


def density(source: str, by: str, margin: int = 0) -> str:
    """Build a Gaussian KDE subquery for ``v``, evaluating each distinct value's kernel at all 200 grid points."""
    return f"""(
    WITH present AS (SELECT {by}, v FROM {source} WHERE v IS NOT NULL),
    extent AS (
        SELECT {by}, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
        FROM present GROUP BY ALL HAVING min(v) < max(v)),
    grid AS (
        SELECT *, lo - {margin} * bandwidth + point_no * (hi - lo + 2 * {margin} * bandwidth) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point_no FROM extent)),
    summed AS (
        SELECT grid.*, sum(copies * exp(-pow((x - v) / bandwidth, 2) / 2) / (n * bandwidth * sqrt(2 * pi()))) AS d
        FROM grid JOIN (SELECT *, count(*) AS copies FROM present GROUP BY ALL) USING ({by}) GROUP BY ALL)
    SELECT *, if(d < 1e-30, 0, d) AS density FROM summed)"""


def box_plot_sql(source: str, by: str) -> str:
    """Build a subquery that computes box plot statistics of ``v`` per group."""
    return f"""(
    WITH present AS (SELECT {by}, v FROM {source} WHERE v IS NOT NULL),
    fenced AS (
        SELECT {by}, q25, q50, q75, max_value, q25 - 1.5 * (q75 - q25) AS lower_fence,
            q75 + 1.5 * (q75 - q25) AS upper_fence
        FROM (SELECT {by}, {STATISTICS} FROM present GROUP BY ALL))
    SELECT fenced.*, count(*) AS n,
        min(v) FILTER (v BETWEEN lower_fence AND upper_fence) AS whisker_low,
        max(v) FILTER (v BETWEEN lower_fence AND upper_fence) AS whisker_high,
        count(*) FILTER (v NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
    FROM present JOIN fenced USING ({by}) GROUP BY ALL)"""


def correlation(x: str, y: str) -> str:
    """Build the ``n_pairs`` and ``correlation`` aggregate expressions over rows where both values are non-null."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"stddev_pop({v}) {pair_filter} > 1e-13 * abs(avg({v}) {pair_filter})"
        for v in (x, y)
    )
    return f"count(*) {pair_filter} AS n_pairs, CASE WHEN {has_variance} THEN corr({x}, {y}) END AS correlation"


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Build a percentage rounded half to even. Working in hundredths keeps ties exactly representable as doubles."""
    return f"round_even(10000 * {numerator} / nullif({denominator}, 0), 0) / 100"


def gaps(name: str) -> str:
    """Build a subquery with one row per table column, giving its position, data type and null count."""
    structs = (
        f"{{column_name: '{column}', column_no: {position}, data_type: '{dtype}', n_missing: count(*) - count({column})}}"
        for position, (column, dtype) in enumerate(TABLE_SCHEMAS[name].items(), start=1)
    )
    return f"""(
    SELECT '{name}' AS table_name, {len(TABLE_SCHEMAS[name])} AS n_columns, *,
        100 * n_missing / nullif(n_rows, 0) AS missing_percent
    FROM (SELECT count(*) AS n_rows, unnest([{", ".join(structs)}], recursive := true) FROM {table(name)}))"""


def indicators(source: str, columns: Iterable[str], keys: str) -> str:
    """One-hot encode string columns in long format: a ``feature`` and 0/1 ``v`` per row and level, including null."""
    unpivoted = unpivot_sql(
        source,
        {name: f"coalesce({name}, 'nan')" for name in columns},
        "column_name",
        "VARCHAR",
    )
    return f"""(
    SELECT {keys}, column_name || '_' || level AS feature, (v = level)::DOUBLE AS v
    FROM {unpivoted} JOIN (SELECT DISTINCT column_name, unnest([v, 'nan']) AS level FROM {unpivoted}) USING (column_name))"""


def packed(long_features: str, key: str, columns: Iterable[str]) -> str:
    """Pivot (``key``, ``feature``, ``v``) rows into ``columns``, with other features in a ``level_features`` map."""
    columns = list(columns)
    pivot_exprs = ", ".join(
        f"max(v) FILTER (feature = '{name}') AS {name}" for name in columns
    )
    map_filter = f"feature NOT IN {tuple(columns)}"
    return f"""
    SELECT {key}, {pivot_exprs}, map_from_entries(list((feature, v) ORDER BY feature) FILTER ({map_filter})) AS level_features
    FROM {long_features} GROUP BY {key}"""
