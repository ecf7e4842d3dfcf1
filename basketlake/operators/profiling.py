"""Profiling reports for any DataFrame, each a small DataFrame.

Every report is one or two Spark jobs however many columns there are:
per-column statistics are computed in a single aggregate (or over an
``unpivot`` of the columns) and then turned into one row per column.
Nothing is sampled unless a function says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.functions.stats import safe_ratio
from basketlake.operators.quantiles import quantile_columns

# Columns the numeric reports describe, when present.
KEY_NUMERIC_COLUMNS = ["order_number", "days_since_prior_order", "add_to_cart_order"]
# Columns the histogram covers, when present.
HISTOGRAM_COLUMNS = KEY_NUMERIC_COLUMNS + ["reordered"]
QUANTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
QUANTILE_NAMES = ["min", "p25", "p50", "p75", "p95", "p99", "max"]
# Percentile sketch accuracy: relative rank error 1 / accuracy.
SKETCH_ACCURACY = 100
HISTOGRAM_BINS = 50
TOP_N = 20


def _present(df: DataFrame, wanted: list[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in wanted if c in have]


def _stack(row: DataFrame, names: list[str], fields: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame with ``<column>__<field>`` cells into one row per column."""
    parts = []
    for name in names:
        parts.append(F.struct(F.lit(name).alias("column"), *[
            F.col(f"`{name}__{f}`").cast(t).alias(f) for f, t in fields
        ]))
    return row.select(F.inline(F.array(*parts)))


# Schema and column selection.


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: its name, the engine's type name (``LongType()``) and nullability."""
    rows = [(f.name, repr(f.dataType), f.nullable) for f in df.schema.fields]
    schema = "column string, spark_type string, nullable boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns in schema order; booleans are neither."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Project onto the numeric or the string columns, in schema order."""
    if kind == "numeric":
        cols = numeric_columns(df)
    elif kind == "string":
        cols = string_columns(df)
    else:
        raise ValueError(f"kind must be 'numeric' or 'string', not {kind!r}")
    return df.select(*[F.col(f"`{c}`") for c in cols])


# NULLs and cardinality.


def profile_nulls(df: DataFrame) -> DataFrame:
    """NULLs per column (NaN is not NULL) with the rate, highest rate first."""
    names = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__null_count") for c in names],
    )
    row = row.select(
        *[F.col(f"`{c}__null_count`") for c in names],
        *[(F.col("__rows") - F.col(f"`{c}__null_count`")).alias(f"{c}__non_null_count") for c in names],
        *[safe_ratio(F.col(f"`{c}__null_count`"), F.col("__rows")).alias(f"{c}__null_rate") for c in names],
    )
    out = _stack(row, names, [("null_count", "bigint"), ("null_rate", "double"), ("non_null_count", "bigint")])
    return out.orderBy(F.col("null_rate").desc(), F.col("column").asc())


def null_rate_series(df: DataFrame) -> DataFrame:
    """NULL rate per column, lowest first: the data behind a bar chart."""
    return profile_nulls(df).select("column", "null_rate").orderBy(F.col("null_rate").asc(), F.col("column").asc())


def _typed_cell(name: str, dtype: T.DataType) -> Column:
    """A column value in one of three typed slots, so that all columns unpivot together.

    Integers keep their exact value, floating values keep float semantics
    (all NaN are one value, -0.0 equals 0.0), and everything else compares
    by its text form.  A NULL fills every slot with NULL, so it groups as a
    value of its own.
    """
    c = F.col(f"`{name}`")
    integral = isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    floating = isinstance(dtype, (T.FloatType, T.DoubleType))
    complex_ = isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))
    text = F.to_json(c) if complex_ else (F.base64(c) if isinstance(dtype, T.BinaryType) else c.cast("string"))
    return F.struct(
        F.lit(name).alias("column"),
        (c.cast("bigint") if integral else F.lit(None).cast("bigint")).alias("i"),
        (c.cast("double") if floating else F.lit(None).cast("double")).alias("d"),
        (F.lit(None).cast("string") if integral or floating else text).alias("s"),
    )


def profile_distinct(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, NULL counted as a value, highest first.

    All columns are unpivoted into typed slots and grouped once by
    ``(column, value)``; partial aggregation collapses repeated values before
    the shuffle, so a hot value costs one row per task.
    """
    spark = df.sparkSession
    names = df.columns
    if not names:
        return spark.createDataFrame([], "column string, distinct_count bigint, distinct_rate double")
    cells = F.explode(F.array(*[_typed_cell(f.name, f.dataType) for f in df.schema.fields]))
    values = df.select(cells.alias("cell")).select("cell.*").groupBy("column", "i", "d", "s").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_column = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct_count"), F.sum("n").alias("rows")
    )
    # Every column is listed, so an empty input still reports each one.
    listed = spark.createDataFrame([(n,) for n in names], "column string")
    # One row per column: a size-bounded broadcast.
    out = listed.join(F.broadcast(per_column), "column", "left").select(
        "column",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        safe_ratio(F.col("distinct_count"), F.col("rows")).alias("distinct_rate"),
    )
    return out.orderBy(F.col("distinct_count").desc(), F.col("column").asc())


# Numeric summaries and quantiles.


def profile_numeric_summary(df: DataFrame, columns: list[str] | None = None, exact: bool = False) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max per key numeric column.

    Quartiles are data values (rank error at most 1 %, or exact with
    ``exact=True``), never interpolated.  NaN sorts above every number, so
    one NaN makes the mean, the deviation and the maximum NaN.
    """
    names = _present(df, KEY_NUMERIC_COLUMNS if columns is None else columns)
    if not names:
        return df.sparkSession.createDataFrame([], _SUMMARY_SCHEMA)
    quartiles = ["p25", "p50", "p75"]
    aggs = []
    for c in names:
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias(f"{c}__q"))
    row = df.agg(*aggs)
    if not exact:
        for c in names:
            for i, p in enumerate(quartiles):
                row = row.withColumn(f"{c}__{p}", F.col(f"`{c}__q`")[i])
    fields = [("count", "bigint"), ("mean", "double"), ("stddev", "double"), ("min", "double")]
    fields += [] if exact else [(p, "double") for p in quartiles]
    fields += [("max", "double")]
    summary = _stack(row, names, fields)
    if exact:
        cells = _numeric_cells(df, names, keep_nan=True)
        q = quantile_columns(cells, [0.25, 0.5, 0.75], quartiles, "discrete")
        # One row per column: a size-bounded broadcast.
        summary = summary.join(F.broadcast(q), "column", "left")
    return summary.select("column", "count", "mean", "stddev", "min", *quartiles, "max")


_SUMMARY_SCHEMA = (
    "column string, count bigint, mean double, stddev double, min double, "
    "p25 double, p50 double, p75 double, max double"
)


def profile_quantiles(df: DataFrame, columns: list[str] | None = None, exact: bool = False) -> DataFrame:
    """Quantiles 0, .25, .5, .75, .95, .99 and 1 of the key numeric columns.

    By default a sketch at 1 % rank error (one aggregate for all columns);
    ``exact=True`` gives the value at position max(1, ceil(q n)), computed
    without gathering a column in one task (see ``operators.quantiles``).
    """
    names = _present(df, KEY_NUMERIC_COLUMNS if columns is None else columns)
    schema = "column string, " + ", ".join(f"{q} double" for q in QUANTILE_NAMES)
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    if exact:
        cells = _numeric_cells(df, names, keep_nan=True)
        row = quantile_columns(cells, QUANTILE_PROBS, QUANTILE_NAMES, "discrete")
        listed = df.sparkSession.createDataFrame([(n,) for n in names], "column string")
        # One row per column: a size-bounded broadcast; columns without values stay NULL.
        return listed.join(F.broadcast(row), "column", "left").select("column", *QUANTILE_NAMES)
    row = df.agg(*[
        F.percentile_approx(F.col(f"`{c}`").cast("double"), QUANTILE_PROBS, SKETCH_ACCURACY).alias(f"{c}__q")
        for c in names
    ])
    for c in names:
        for i, q in enumerate(QUANTILE_NAMES):
            row = row.withColumn(f"{c}__{q}", F.col(f"`{c}__q`")[i])
    return _stack(row, names, [(q, "double") for q in QUANTILE_NAMES])


def profile_quantiles_exact(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return profile_quantiles(df, columns, exact=True)


# Frequent values.


def _value_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """``(column, value, count)`` over an unpivot of the string columns; NULL is a value."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in names
    ]))
    return df.select(cells.alias("cell")).select("cell.column", "cell.value").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_values(df: DataFrame, min_distinct: int = 2, max_distinct: int | None = None, top_n: int = TOP_N,
               columns: list[str] | None = None) -> DataFrame:
    """Most frequent values of each string column whose distinct count is in range.

    The distinct count includes NULL.  Ranking keeps the ``top_n`` highest
    counts per column, ties by value ascending with NULL last.  The per-column
    limit is planned as a partial top-k before the shuffle, so no task holds
    all values of a column.
    """
    names = string_columns(df) if columns is None else columns
    if not names:
        return df.sparkSession.createDataFrame([], "column string, value string, count bigint")
    counts = _value_counts(df, names)
    cardinality = counts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_count"))
    keep = cardinality.filter(F.col("distinct_count") >= min_distinct)
    if max_distinct is not None:
        keep = keep.filter(F.col("distinct_count") <= max_distinct)
    # One row per profiled column: a size-bounded broadcast.
    kept = counts.join(F.broadcast(keep.select("column")), "column")
    rank = F.row_number().over(
        Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    )
    return kept.withColumn("__rank", rank).filter(F.col("__rank") <= top_n).select("column", "value", "count")


def profile_top_categories(df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top values of every string column with more than one distinct value."""
    return top_values(df, min_distinct=2, top_n=top_n)


def low_cardinality_top_values(df: DataFrame, top_n: int = TOP_N, max_distinct: int = 50) -> DataFrame:
    """Top values of the string columns with 2 to ``max_distinct`` distinct values."""
    return top_values(df, min_distinct=2, max_distinct=max_distinct, top_n=top_n)


# Distribution charts as tables.


def _numeric_cells(df: DataFrame, names: list[str], keep_nan: bool = False) -> DataFrame:
    """``(column, x)`` for every non-NULL value (and not NaN unless ``keep_nan``)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("x")) for c in names
    ]))
    out = df.select(cells.alias("cell")).select("cell.column", "cell.x").filter(F.col("x").isNotNull())
    return out if keep_nan else out.filter(~F.isnan("x"))


def histogram(df: DataFrame, columns: list[str] | None = None, bins: int = HISTOGRAM_BINS,
              sample_limit: int | None = None) -> DataFrame:
    """Equal-width bin counts of each column over all its values.

    With ``lo``/``hi`` the column's min and max (widened by 0.5 each way when
    equal), ``x`` falls in bin ``min(bins - 1, floor((x - lo) * bins / (hi - lo)))``;
    the last bin is closed.  Every bin is returned, empty ones with count 0,
    so the counts sum to the column's value count.  Columns without values
    are skipped.  ``sample_limit`` caps the values per column (opt-in).
    """
    names = _present(df, HISTOGRAM_COLUMNS if columns is None else columns)
    cells = _sampled_cells(df, names, sample_limit)
    stats = cells.groupBy("column").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    stats = stats.select(
        "column",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = F.col("hi") - F.col("lo")
    # One row per column: a size-bounded broadcast.
    binned = cells.join(F.broadcast(stats), "column").select(
        "column",
        F.least(F.lit(bins - 1), F.floor((F.col("x") - F.col("lo")) * F.lit(float(bins)) / width)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left").select(
        "column",
        "bin",
        (F.col("lo") + F.col("bin") * width / F.lit(float(bins))).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * width / F.lit(float(bins))).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out.orderBy("column", "bin")


def _sampled_cells(df: DataFrame, names: list[str], sample_limit: int | None) -> DataFrame:
    if sample_limit is None:
        return _numeric_cells(df, names)
    parts = [_numeric_cells(df.select(F.col(f"`{c}`")), [c]).limit(sample_limit) for c in names]
    if not parts:
        return _numeric_cells(df, names)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def boxplot_stats(df: DataFrame, columns: list[str] | None = None, sample_limit: int | None = None,
                  exact: bool = True) -> DataFrame:
    """Quartiles (linearly interpolated), whiskers and outlier count per column.

    Whiskers reach the most extreme values within 1.5 IQR of the box and
    never end inside it; values beyond them are outliers.  Exact quartiles
    are computed without gathering a column in one task (see
    ``operators.quantiles``); ``exact=False`` uses the 1 % rank-error sketch
    instead (quartiles are then data values, not interpolated).  Columns
    without values are skipped.
    """
    names = _present(df, KEY_NUMERIC_COLUMNS if columns is None else columns)
    cells = _sampled_cells(df, names, sample_limit)
    probs, labels = [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    if exact:
        box = quantile_columns(cells, probs, labels, "linear")
    else:
        q = cells.groupBy("column").agg(F.percentile_approx("x", probs, SKETCH_ACCURACY).alias("q"))
        box = q.select("column", *[F.col("q")[i].alias(n) for i, n in enumerate(labels)])
    box = box.withColumn("iqr", F.col("q3") - F.col("q1"))
    box = box.withColumn("fence_low", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "fence_high", F.col("q3") + 1.5 * F.col("iqr")
    )
    x = F.col("x")
    # One row per column: a size-bounded broadcast.
    reach = cells.join(F.broadcast(box), "column").groupBy("column").agg(
        F.min(F.when(x >= F.col("fence_low"), x)).alias("reach_low"),
        F.max(F.when(x <= F.col("fence_high"), x)).alias("reach_high"),
        F.count_if((x < F.col("fence_low")) | (x > F.col("fence_high"))).alias("outlier_count"),
    )
    out = box.join(reach, "column").select(
        "column",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("reach_low")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("reach_high")).alias("whisker_high"),
        F.col("outlier_count").cast("bigint").alias("outlier_count"),
    )
    return out.orderBy("column")


def histogram_sampled(df: DataFrame, sample_limit: int = 10000) -> DataFrame:
    """Histogram bins with the box statistics of the same capped sample per column.

    Draws at most ``sample_limit`` non-NULL values per column, as chart
    renderers do; the full-data reports are ``histogram`` and ``boxplot_stats``.
    """
    hist = histogram(df, sample_limit=sample_limit)
    box = boxplot_stats(df, columns=_present(df, HISTOGRAM_COLUMNS), sample_limit=sample_limit)
    return hist.join(box, "column", "left").orderBy("column", "bin")


def lines_by(df: DataFrame, column: str) -> DataFrame:
    """Lines per value of ``column`` (NULL and out-of-range values included), ascending."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col(column).asc_nulls_first())


def lines_by_dow(df: DataFrame) -> DataFrame:
    return lines_by(df, "order_dow")


def lines_by_hour(df: DataFrame) -> DataFrame:
    return lines_by(df, "order_hour_of_day")


# DuckDB statements over a view named ``order_lines`` stating the same
# reports for the raw order-line columns, used by the tests.

_RAW_COLUMNS = [
    "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
    "eval_set", "product_id", "product_name", "aisle_id", "aisle", "department_id", "department",
    "add_to_cart_order", "reordered", "batch_id",
]
_RAW_STRING_COLUMNS = ["eval_set", "product_name", "aisle", "department", "batch_id"]
_RAW_NUMERIC_COLUMNS = [c for c in _RAW_COLUMNS if c not in _RAW_STRING_COLUMNS]
_RAW_TYPES = {c: ("StringType()" if c in _RAW_STRING_COLUMNS else
                  "DoubleType()" if c == "days_since_prior_order" else "LongType()") for c in _RAW_COLUMNS}

PROFILE_SCHEMA_SQL = "SELECT * FROM (VALUES {}) AS t(\"column\", spark_type, nullable)".format(
    ", ".join(f"('{c}', '{_RAW_TYPES[c]}', true)" for c in _RAW_COLUMNS)
)

SELECT_BY_TYPE_SQL = "SELECT {} FROM order_lines".format(", ".join(_RAW_NUMERIC_COLUMNS))

_NULLS_PART = """SELECT '{c}' AS "column", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS null_rate,
  CAST(count(*) - count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS non_null_count FROM order_lines"""

PROFILE_NULLS_SQL = (
    " UNION ALL ".join(_NULLS_PART.format(c=c) for c in _RAW_COLUMNS)
    + ' ORDER BY null_rate DESC, "column"'
)

NULL_RATE_SERIES_SQL = f'SELECT "column", null_rate FROM ({PROFILE_NULLS_SQL}) ORDER BY null_rate, "column"'

_DISTINCT_PART = """SELECT '{c}' AS "column",
  CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) / count(*) END AS distinct_rate
  FROM order_lines"""

PROFILE_DISTINCT_SQL = (
    " UNION ALL ".join(_DISTINCT_PART.format(c=c) for c in _RAW_COLUMNS)
    + ' ORDER BY distinct_count DESC, "column"'
)

_EXACT_PART = """SELECT '{c}' AS "column", {cols} FROM (
  SELECT quantile_disc(CAST({c} AS DOUBLE), [0.0, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]) AS q FROM order_lines)"""

PROFILE_QUANTILES_EXACT_SQL = " UNION ALL ".join(
    _EXACT_PART.format(c=c, cols=", ".join(f"q[{i + 1}] AS {n}" for i, n in enumerate(QUANTILE_NAMES)))
    for c in KEY_NUMERIC_COLUMNS
)

_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM order_lines" for c in _RAW_STRING_COLUMNS
)

_TOP_VALUES_SQL = """
WITH cells AS ({cells}),
counts AS (SELECT "column", value, count(*) AS count FROM cells GROUP BY "column", value),
card AS (SELECT "column", count(*) AS d FROM counts GROUP BY "column"),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c."column" ORDER BY c.count DESC, c.value ASC NULLS LAST) AS rn
  FROM counts c JOIN card USING ("column") WHERE {keep})
SELECT "column", value, CAST(count AS BIGINT) AS count FROM ranked WHERE rn <= 20
"""

PROFILE_TOP_CATEGORIES_SQL = _TOP_VALUES_SQL.format(cells=_VALUE_COUNTS_SQL, keep="card.d >= 2")
LOW_CARDINALITY_TOP_VALUES_SQL = _TOP_VALUES_SQL.format(cells=_VALUE_COUNTS_SQL, keep="card.d BETWEEN 2 AND 50")

_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS x FROM order_lines "
    f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
    for c in HISTOGRAM_COLUMNS
)

HISTOGRAM_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
s0 AS (SELECT "column", min(x) AS lo0, max(x) AS hi0 FROM cells GROUP BY "column"),
s AS (SELECT "column", CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
b AS (SELECT c."column", CAST(least(49, floor((c.x - s.lo) * 50.0 / (s.hi - s.lo))) AS INTEGER) AS bin
      FROM cells c JOIN s USING ("column")),
n AS (SELECT "column", bin, count(*) AS count FROM b GROUP BY "column", bin),
g AS (SELECT "column", lo, hi, CAST(bin AS INTEGER) AS bin FROM s, range(0, 50) t(bin))
SELECT g."column", g.bin, g.lo + g.bin * (g.hi - g.lo) / 50.0 AS lower,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / 50.0 AS upper, CAST(coalesce(n.count, 0) AS BIGINT) AS count
FROM g LEFT JOIN n USING ("column", bin) ORDER BY g."column", g.bin
"""

_BOX_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS x FROM order_lines "
    f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
    for c in KEY_NUMERIC_COLUMNS
)

BOXPLOT_STATS_SQL = f"""
WITH cells AS ({_BOX_CELLS_SQL}),
q AS (SELECT "column", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY "column"),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f."column", f.q1, f.median, f.q3,
       least(f.q1, min(c.x) FILTER (WHERE c.x >= f.lo)) AS whisker_low,
       greatest(f.q3, max(c.x) FILTER (WHERE c.x <= f.hi)) AS whisker_high,
       CAST(count(*) FILTER (WHERE c.x < f.lo OR c.x > f.hi) AS BIGINT) AS outlier_count
FROM f JOIN cells c USING ("column")
GROUP BY f."column", f.q1, f.median, f.q3 ORDER BY f."column"
"""

LINES_BY_DOW_SQL = (
    "SELECT order_dow, CAST(count(*) AS BIGINT) AS count FROM order_lines GROUP BY order_dow "
    "ORDER BY order_dow NULLS FIRST"
)
LINES_BY_HOUR_SQL = (
    "SELECT order_hour_of_day, CAST(count(*) AS BIGINT) AS count FROM order_lines "
    "GROUP BY order_hour_of_day ORDER BY order_hour_of_day NULLS FIRST"
)
