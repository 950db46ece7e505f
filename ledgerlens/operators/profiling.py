"""Profiling and data-quality checks over the raw tables.

Each check is one distributed query that returns a small table. Profiles over several
columns use one aggregation per table (not one pass per column), and reshape the
one-row result into a row per column.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import columns as C
from ledgerlens.sources.workspace import shared_dir

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType)


def _stack(one_row: DataFrame, entries: list[tuple], schema: str) -> DataFrame:
    """Turn one wide row into many rows: each entry is a tuple of Columns."""
    names = [f.split()[0] for f in schema.split(",")]
    structs = [F.struct(*[c.alias(n) for c, n in zip(entry, names)]) for entry in entries]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# catalog and profiles -----------------------------------------------------
def column_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's column names in stored order, joined by ', '."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, ", ".join(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, columns string")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Every column of every table; its place in this list is its number."""
    return [(name, c) for name, df in tables.items() for c in df.columns]


#: Distinct values that one task counts of columns in which most rows have a value of their own.
TASK_VALUES = 1_000_000


def column_sizes(tables: dict[str, DataFrame]) -> list[tuple[int, int]]:
    """The rows behind each column and roughly how many distinct values it has, from small sketches. They only
    decide how exact counts are made."""
    sizes = []
    for df in tables.values():
        n, *distinct = df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(c) for c in df.columns]).first()
        sizes += [(n, d) for d in distinct]
    return sizes


def cell_counts(tables: dict[str, DataFrame], max_distinct: int | None = None) -> DataFrame:
    """(column_no, value, k): how often each value of each column occurs.

    Values are text, which keeps them distinct exactly as stored (case, spaces, decimal scale).
    Repeats are combined before the shuffle, but not in columns where most rows have a value of their
    own: there a task would only hold all that it reads. These are dealt over tasks by value, as many
    as their values require. With ``max_distinct``, columns that have far more values are left out."""
    sizes = column_sizes(tables)
    wanted = [i for i, (_, d) in enumerate(sizes) if max_distinct is None or d <= 10 * max_distinct + 100]
    own = {i for i in wanted if sizes[i][1] > max(TASK_VALUES / 10, sizes[i][0] / 2)}
    number = {column: i for i, column in enumerate(_columns(tables))}

    def cells(chosen: set[int]) -> DataFrame:
        none = next(iter(tables.values())).sparkSession.range(0)
        frames = [none.select(F.col("id").cast("short").alias("column_no"), F.col("id").cast("string").alias("value"))]
        for name, df in tables.items():
            if columns := [c for c in df.columns if number[name, c] in chosen]:
                frames.append(df.select(F.explode(F.array(*[
                    F.struct(F.lit(number[name, c]).cast("short").alias("column_no"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cell"))
                    .select("cell.*"))
        return _union(frames)

    count = lambda rows: rows.groupBy("column_no", "value").agg(F.count(F.lit(1)).alias("k"))
    counts = count(cells(set(wanted) - own))
    if own:
        tasks = math.ceil(sum(sizes[i][1] for i in own) / TASK_VALUES)
        counts = counts.unionByName(count(cells(own).repartition(tasks, "column_no", "value")))
    return counts


def _named(counts: DataFrame, tables: dict[str, DataFrame], stored: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each column of the tables with its name, stored place and type, and ``counts`` by number."""
    order = {name: (stored or {}).get(name, df.columns) for name, df in tables.items()}
    rows = [(i, name, c, order[name].index(c) + 1 if c in order[name] else None, tables[name].schema[c].dataType.simpleString(), len(order[name]))
            for i, (name, c) in enumerate(_columns(tables))]
    names = counts.sparkSession.createDataFrame(
        rows, "column_no short, table_name string, column_name string, position int, data_type string, n_columns int")
    return F.broadcast(names).join(counts, "column_no", "left")


def table_profile(tables: dict[str, DataFrame], stored: dict[str, list[str]] | None = None) -> DataFrame:
    """Per table and column: position, type, table size, NULLs and distinct non-NULL values.

    ``stored`` may name each table's columns in stored order, where that differs from the tables'."""
    per_column = cell_counts(tables).groupBy("column_no").agg(
        F.sum("k").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("k"))).alias("n_null"), F.count("value").alias("n_distinct"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return _named(per_column, tables, stored).select("table_name", "column_name", "position", "data_type", count("n_rows"),
                                                     "n_columns", count("n_null"), count("n_distinct"))


def approx_table_profile(tables: dict[str, DataFrame], stored: dict[str, list[str]] | None = None, lg_size: int = 14) -> DataFrame:
    """As :func:`table_profile`, with estimated distinct counts and no shuffle of values.

    One aggregation a table keeps a mergeable sketch of 2^``lg_size`` small registers for each column
    (an error of about 1% at 14), fed with hashes of the values; every task sends one row."""
    numbers, frames = iter(range(len(_columns(tables)))), []
    for df in tables.values():
        sketch = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), F.lit(lg_size)))
        one = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"n_{i}") for i, c in enumerate(df.columns)],
                     *[sketch(c).alias(f"d_{i}") for i, c in enumerate(df.columns)])
        frames.append(_stack(one, [(F.lit(next(numbers)).cast("short"), F.col("n_rows"), F.col("n_rows") - F.col(f"n_{i}"),
                                    F.coalesce(f"d_{i}", F.lit(0)).cast("bigint")) for i in range(len(df.columns))],
                             "column_no short,n_rows bigint,n_null bigint,n_distinct_approx bigint"))
    return _named(_union(frames), tables, stored).select("table_name", "column_name", "position", "data_type", "n_rows", "n_columns",
                                                         "n_null", "n_distinct_approx")


def ledger_span(trans: DataFrame) -> DataFrame:
    """Smallest and largest raw date (as numbers) and the number of distinct accounts."""
    return trans.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                     F.count_distinct("account_id").alias("n_accounts"))


def loan_status_mix(loan: DataFrame) -> DataFrame:
    """Loans per status: count, mean amount, share; A/B finished, C/D running."""
    per = loan.groupBy("status").agg(F.count(F.lit(1)).alias("n_loans"), F.sum("amount").alias("amount"), F.count("amount").alias("n_amounts"))
    group = (F.when(F.col("status").isin("A", "B"), "finished")
             .when(F.col("status").isin("C", "D"), "running"))
    total = F.sum("n_loans").over(Window.partitionBy())
    return per.select("status", group.alias("status_group"), "n_loans",
                      C.ratio_half_away(F.col("amount") * 100, F.col("n_amounts") * 100).alias("avg_amount"),
                      C.ratio_half_away(F.col("n_loans") * 100, total, 2).alias("pct_loans"))


def value_counts(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Frequency of each stored value, NULL included; exact text, untrimmed."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows")


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """Count of counts: how many keys occur once, twice, ..."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("k"))
    return per_key.groupBy(F.col("k").alias("n_per_key")).agg(F.count(F.lit(1)).alias("n_keys"))


def duplicate_key_counts(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows beyond each key value's first occurrence (NULL counts as one value)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("k"))
    t = per_key.agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return t.select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_distinct",
                    (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_extra"))


def non_numeric_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, values that are NULL or do not read as a decimal number."""
    one = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(C.is_non_numeric(c)).alias(f"bad_{i}") for i, c in enumerate(columns)])
    return _stack(one, [(F.lit(c), F.col("n_rows"), F.col(f"bad_{i}")) for i, c in enumerate(columns)],
                  "column_name string, n_rows bigint, n_non_numeric bigint")


def non_numeric_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any listed column is NULL or not a number."""
    cond = None
    for c in columns:
        cond = C.is_non_numeric(c) if cond is None else cond | C.is_non_numeric(c)
    return df.where(cond)


def date_column_scan(tables: dict[str, DataFrame], words=("date", "issued")) -> DataFrame:
    """Columns whose name suggests a date, with their type and the smallest value as a sample."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if any(w in c.lower() for w in words)]
        if not cols:
            continue
        one = df.agg(*[F.min(c).cast("string").alias(f"s_{i}") for i, c in enumerate(cols)])
        frames.append(_stack(one, [(F.lit(name), F.lit(c), F.lit(df.schema[c].dataType.simpleString()),
                                    F.col(f"s_{i}")) for i, c in enumerate(cols)],
                             "table_name string, column_name string, data_type string, sample string"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def yymmdd_part_ranges(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Minimum and maximum of the YY, MM and DD parts of a packed integer date."""
    yy, mm, dd = C.yymmdd_parts(F.col(column))
    t = df.where(F.col(column).isNotNull()).agg(
        F.min(yy).alias("yy_min"), F.max(yy).alias("yy_max"), F.min(mm).alias("mm_min"),
        F.max(mm).alias("mm_max"), F.min(dd).alias("dd_min"), F.max(dd).alias("dd_max"))
    return t.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    *[F.col(c).cast("bigint").alias(c) for c in
                      ["yy_min", "yy_max", "mm_min", "mm_max", "dd_min", "dd_max"]])


def decoded_date_span(trans: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last decoded ledger date and the calendar years spanned."""
    d = C.parse_yymmdd("date", config)
    t = trans.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))
    return t.select("first_date", "last_date",
                    (F.year("last_date") - F.year("first_date") + 1).cast("int").alias("n_years"))


def blank_kinds(df: DataFrame, column: str = "k_symbol") -> DataFrame:
    """NULL, empty, single-space and other all-space values counted apart."""
    c = F.col(column)
    other = (c != "") & (c != " ") & (C.trim_spaces(c) == "")
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(c.isNull()).alias("n_null"),
                  F.count_if(c == "").alias("n_empty"), F.count_if(c == " ").alias("n_single_space"),
                  F.count_if(other).alias("n_other_blank"))


def low_cardinality_scan(tables: dict[str, DataFrame], max_distinct: int = 12) -> DataFrame:
    """Value counts of every column with 2 to ``max_distinct`` distinct non-NULL values.

    One pass counts the values of all columns that may have so few; those that do are then picked."""
    counts = cell_counts(tables, max_distinct)
    few = counts.groupBy("column_no").agg(F.count("value").alias("n")).where(F.col("n").between(2, max_distinct)).select("column_no")
    return _named(counts.join(F.broadcast(few), "column_no"), tables).where("k is not null").select(
        "table_name", "column_name", "value", F.col("k").alias("n_rows"))


def crosstab(df: DataFrame, row: str, col: str, values: dict, null_label: str = "rong",
             other_label: str | None = "other") -> DataFrame:
    """Rows per value of ``row`` (NULL its own row) by value of ``col``, 0 where none.

    ``values`` maps each counted value of ``col`` to its output column; NULLs of ``col``
    go to ``null_label`` and any other value to ``other_label``. One aggregation with a
    conditional count per column, so no separate pass collects the column's values.
    """
    c = F.col(col)
    aggs = [F.count_if(c == v).alias(name) for v, name in values.items()]
    aggs.append(F.count_if(c.isNull()).alias(null_label))
    if other_label:
        aggs.append(F.count_if(c.isNotNull() & ~c.isin(*values)).alias(other_label))
    return df.groupBy(row).agg(*aggs)


# Raw operation codes and the crosstab column that counts each.
CROSSTAB_OPERATIONS = {
    "VKLAD": "vklad",
    "PREVOD Z UCTU": "prevod_z_uctu",
    "VYBER": "vyber",
    "PREVOD NA UCET": "prevod_na_ucet",
    "VYBER KARTOU": "vyber_kartou",
}


def type_operation_crosstab(trans: DataFrame) -> DataFrame:
    """Rows per raw type by operation; NULL operations under 'rong', others under 'other'."""
    return crosstab(trans, "type", "operation", CROSSTAB_OPERATIONS)


def share_of_total(trans: DataFrame, keys=("type", "operation")) -> DataFrame:
    """Count and percentage (2 places, half away from zero) of rows per key combination."""
    per = trans.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return (per.select(*keys, "n_rows", C.ratio_half_away(F.col("n_rows") * 100, total, 2).alias("pct"))
            .orderBy(F.col("n_rows").desc(), *[F.col(k).asc_nulls_last() for k in keys]))


QUARTILES = (0.25, 0.5, 0.75)


def ranged_value_counts(df: DataFrame, keys: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Distinct values of ``value`` per group, NULL included, with their counts (``_g``, ``_v``,
    ``_c``), range-partitioned over (group, value) and tagged with the partition (``_pid``).

    Counting combines map-side; the result is written to the shared folder once, so every
    later use sees the same range partitions.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    counts = df.groupBy(_group_key(keys), v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = f"{shared_dir(spark)}/quantile_ranges/{uuid.uuid4().hex}"
    (counts.repartitionByRange(n_parts, "_g", "_v").withColumn("_pid", F.spark_partition_id())
     .write.parquet(fixed))
    return spark.read.parquet(fixed)


def quantiles_from_counts(tagged: DataFrame, probs=QUARTILES) -> DataFrame:
    """Exact percentiles per group (``_g``) from ``ranged_value_counts``: one ``_q`` array in
    ``probs`` order, interpolated linearly at rank p * (n - 1).

    Each range partition's share of its group gives it a rank offset; the values at the
    wanted ranks are then picked from running counts within the partitions that hold one,
    so no task ever holds a whole group and most partitions are never sorted.
    """
    tagged = tagged.where("_v is not null")
    parts = tagged.groupBy("_g", "_pid").agg(F.sum("_c").alias("_pc"))
    in_group = Window.partitionBy("_g").orderBy("_pid")
    parts = (parts.withColumn("_offset", F.sum("_pc").over(in_group) - F.col("_pc"))
             .withColumn("_n", F.sum("_pc").over(Window.partitionBy("_g"))))
    pos = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    rank = [F.struct(F.lit(i).alias("i"), F.lit(False).alias("hi"), F.floor(x).alias("r"),
                     (x - F.floor(x)).alias("frac")) for i, x in enumerate(pos)]
    rank += [F.struct(F.lit(i).alias("i"), F.lit(True).alias("hi"), F.ceil(x).alias("r"),
                      F.lit(0.0).alias("frac")) for i, x in enumerate(pos)]
    targets = (parts.select("_g", "_n").distinct()
               .select("_g", F.explode(F.array(*rank)).alias("t")).select("_g", "t.*")
               .join(parts.select("_g", "_pid", "_offset", "_pc"), "_g")
               .where((F.col("r") >= F.col("_offset")) & (F.col("r") < F.col("_offset") + F.col("_pc"))))
    running = Window.partitionBy("_g", "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = tagged.join(targets.select("_g", "_pid").distinct(), ["_g", "_pid"], "left_semi")
    ranked = near.withColumn("_cum", F.sum("_c").over(running))
    picked = (ranked.join(targets, ["_g", "_pid"])
              .where((F.col("r") >= F.col("_offset") + F.col("_cum") - F.col("_c"))
                     & (F.col("r") < F.col("_offset") + F.col("_cum"))))
    per_p = picked.groupBy("_g", "i").agg(
        F.max(F.when(~F.col("hi"), F.col("_v"))).alias("lo"), F.max(F.when(F.col("hi"), F.col("_v"))).alias("up"),
        F.max(F.when(~F.col("hi"), F.col("frac"))).alias("frac"))
    q = F.col("lo") + F.col("frac") * (F.col("up") - F.col("lo"))
    return (per_p.groupBy("_g")
            .agg(F.sort_array(F.collect_list(F.struct("i", q.alias("q")))).alias("_qs"))
            .select("_g", F.transform("_qs", lambda x: x["q"]).alias("_q")))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs=QUARTILES,
                    partitions: int | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys`` (``_g``, the struct of the keys)."""
    return quantiles_from_counts(ranged_value_counts(df, keys, value, partitions), probs)


def _group_key(keys: list[str]):
    """The grouping columns as one struct: structs compare equal field by field with
    NULL equal to NULL, so a NULL group joins to itself."""
    return F.struct(*[F.col(k) for k in keys] or [F.lit(0).alias("_")]).alias("_g")


def _describe(df: DataFrame, keys: list[str], value: str, groups: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max per group; of the
    keys in ``groups`` if given, else of those in ``df``.

    The input is read once, into distinct values with counts; every statistic comes from
    that table. Squared deviations are summed around the mean of each range of values and then
    moved to the group's mean, so no task reads a whole group.
    """
    counted = ranged_value_counts(df, keys, value)
    tagged = counted.where("_v is not null")
    weighted = lambda value, count: F.sum(F.col(value) * F.col(count)) / F.sum(count)
    deviation = lambda value, mean, count: F.col(count) * (F.col(value) - F.col(mean)) * (F.col(value) - F.col(mean))
    ranges = tagged.groupBy("_g", "_pid").agg(F.sum("_c").alias("_n"), weighted("_v", "_c").alias("_mean"),
                                              F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    within = tagged.join(ranges.select("_g", "_pid", "_mean"), ["_g", "_pid"]).groupBy("_g", "_pid").agg(
        F.sum(deviation("_v", "_mean", "_c")).alias("_ss"))
    first = ranges.groupBy("_g").agg(F.sum("_n").alias("n"), weighted("_mean", "_n").alias("mean"), F.min("_min").alias("min"), F.max("_max").alias("max"))
    spread = ranges.join(within, ["_g", "_pid"]).join(first.select("_g", "mean"), "_g").groupBy("_g").agg(
        F.sum(F.col("_ss") + deviation("_mean", "mean", "_n")).alias("ss"))
    stats = first.join(spread, "_g").join(quantiles_from_counts(tagged), "_g", "left")
    groups = counted.select("_g").distinct() if groups is None else groups.select(_group_key(keys))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return groups.join(stats, "_g", "left").select(
        *[F.col("_g")[k].alias(k) for k in keys], n.alias("n"), "mean",
        F.when(n >= 2, F.sqrt(F.col("ss") / (n - 1))).alias("std"), "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def numeric_describe(tables: dict[str, DataFrame]) -> DataFrame:
    """The eight summary statistics of every numeric column of every table."""
    numeric = [(name, f.name) for name, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    number = {column: i for i, column in enumerate(numeric)}
    frames = []
    for name, df in tables.items():
        cols = [c for table, c in numeric if table == name]
        if not cols:
            continue
        frames.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(number[name, c]).alias("column_no"), F.col(c).cast("double").alias("value")) for c in cols
        ])).alias("cell")).select("cell.*"))
    names = frames[0].sparkSession.createDataFrame([(i, *column) for column, i in number.items()],
                                                   "column_no int, table_name string, column_name string")
    described = _describe(_union(frames), ["column_no"], "value", names)
    return described.join(F.broadcast(names), "column_no").select("table_name", "column_name", *described.columns[1:])


def grouped_describe(df: DataFrame, by: str, column: str) -> DataFrame:
    """The eight statistics of ``column`` per value of ``by`` (NULL its own group)."""
    return _describe(df, [by], column)


def null_subset_describe(df: DataFrame, null_col: str, column: str) -> DataFrame:
    """The eight statistics of ``column`` over rows where ``null_col`` is NULL; one row,
    with n = 0 and NULL statistics when there are none."""
    one = df.sparkSession.range(1).select(F.struct(F.lit(0).alias("_")).alias("_g"))
    stats = _describe(df.where(F.col(null_col).isNull()), [], column).withColumn(
        "_g", F.struct(F.lit(0).alias("_")))
    return one.join(stats, "_g", "left").select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min", "q25", "median", "q75", "max")


def structural_null_profile(df: DataFrame, null_col: str, by_columns) -> DataFrame:
    """Where NULLs of ``null_col`` fall across the values of each ``by`` column."""
    frames = []
    for by in by_columns:
        per = df.groupBy(F.col(by).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(null_col).isNull()).alias("n_null_operation"))
        frames.append(per.select(F.lit(by).alias("by_column"), "value", "n_rows", "n_null_operation",
                                 C.pct("n_null_operation", "n_rows").alias("pct_null_operation")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def overdraft_summary(trans: DataFrame) -> DataFrame:
    """Rows with a negative balance, their share, the accounts affected and the lowest balance."""
    neg = F.col("balance") < 0
    t = trans.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(neg).alias("n_negative"),
                  F.count_distinct(F.when(neg, F.col("account_id"))).alias("n_accounts_negative"),
                  F.min(F.when(neg, F.col("balance"))).alias("min_balance"))
    return t.select("n_rows", "n_negative", C.pct("n_negative", "n_rows").alias("pct_negative"),
                    "n_accounts_negative", "min_balance")


def overdraft_by_purpose(trans: DataFrame) -> DataFrame:
    """Raw purpose codes of postings that left a negative balance."""
    return trans.where(F.col("balance") < 0).groupBy("k_symbol").agg(F.count(F.lit(1)).alias("n_rows"))


def _encoded_month(col: str = "birth_number"):
    return (F.floor(F.col(col) / 100) % 100).cast("bigint")


def birth_month_histogram(client: DataFrame) -> DataFrame:
    """Clients per encoded birth month; women's months carry +50."""
    return client.groupBy(_encoded_month().alias("encoded_month")).agg(F.count(F.lit(1)).alias("n_clients"))


def birth_month_clusters(client: DataFrame) -> DataFrame:
    """The low (<= 12) and high (> 12) encoded-month clusters and the gap between their minima."""
    m = _encoded_month()
    low, high = m <= 12, m > 12
    t = client.agg(F.count(F.lit(1)).alias("n"),
                   F.min(F.when(low, m)).alias("lo_min"), F.max(F.when(low, m)).alias("lo_max"),
                   F.count_if(low).alias("lo_n"),
                   F.min(F.when(high, m)).alias("hi_min"), F.max(F.when(high, m)).alias("hi_max"),
                   F.count_if(high).alias("hi_n"))
    gap = (F.col("hi_min") - F.col("lo_min")).cast("bigint")
    share = lambda n: F.try_divide(F.col(n).cast("double"), F.col("n").cast("double"))
    return _stack(t, [(F.lit("low"), F.col("lo_min"), F.col("lo_max"), F.col("lo_n"), share("lo_n"), gap),
                      (F.lit("high"), F.col("hi_min"), F.col("hi_max"), F.col("hi_n"), share("hi_n"), gap)],
                  "cluster string, min_month bigint, max_month bigint, n_clients bigint, share double, gap bigint")


# previous posting in ledger order ------------------------------------------
# Postings per window partition: (account, day, trans_id // CHUNK_IDS).
CHUNK_IDS = 1 << 20


def with_previous_balance(postings: DataFrame, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Add ``prev_balance`` and ``has_prev``: the previous posting of the account in
    (trans_date, trans_id) order, without a window over a whole account or day.

    Postings are cut into chunks (account, day, trans_id // chunk_ids); since posting ids
    rise through the day, chunks follow ledger order. Windows run within a chunk; the
    first posting of a chunk takes the last balance of the account's previous chunk,
    found by a window over one summary row per chunk. A hot account is thus spread over
    many small window partitions.
    """
    chunk = F.floor(F.col("trans_id") / chunk_ids).alias("_chunk")
    keyed = postings.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy("account_id", "trans_date", "_chunk").orderBy("trans_id")
    rows = keyed.withColumn("_rn", F.row_number().over(in_chunk)).withColumn("_lag", F.lag("balance").over(in_chunk))
    chunks = keyed.groupBy("account_id", "trans_date", "_chunk").agg(
        F.max_by("balance", "trans_id").alias("_chunk_last"))
    by_chunk = Window.partitionBy("account_id").orderBy("trans_date", "_chunk")
    chunks = chunks.select("account_id", "trans_date", "_chunk",
                           F.lag("_chunk_last").over(by_chunk).alias("_prev_chunk_last"),
                           F.lag("trans_date").over(by_chunk).isNotNull().alias("_has_prev_chunk"))
    joined = rows.join(chunks, ["account_id", "trans_date", "_chunk"], "left")
    first_of_chunk = F.col("_rn") == 1
    return joined.select(
        *postings.columns,
        F.when(first_of_chunk, F.col("_prev_chunk_last")).otherwise(F.col("_lag")).alias("prev_balance"),
        F.when(first_of_chunk, F.col("_has_prev_chunk")).otherwise(F.lit(True)).alias("has_prev"))


def infer_direction(postings: DataFrame, tol: float = 0.01) -> DataFrame:
    """Per raw type, shares of postings whose balance rose or fell by their amount.

    ``postings``: distinct postings with raw ``type`` and decoded ``trans_date``.
    An account's first posting is left out; a NULL comparison counts as not met.
    """
    p = with_previous_balance(postings).where(F.col("has_prev"))
    delta = F.col("balance") - F.col("prev_balance")
    up = F.coalesce(F.abs(delta - F.col("amount")) < tol, F.lit(False))
    down = F.coalesce(F.abs(delta + F.col("amount")) < tol, F.lit(False))
    return p.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(up, 1.0).otherwise(0.0)).alias("share_up"),
        F.avg(F.when(down, 1.0).otherwise(0.0)).alias("share_down"))


def balance_chain_breaks(silver_trans: DataFrame, tol: float = 0.01) -> DataFrame:
    """Postings whose balance is not the previous balance plus or minus their amount."""
    p = with_previous_balance(silver_trans).where(F.col("has_prev"))
    d = F.col("direction")
    expected = (F.when(d == "Credit", F.col("prev_balance") + F.col("amount"))
                .when(d == "Debit", F.col("prev_balance") - F.col("amount"))).cast("decimal(19,2)")
    diff = (F.col("balance") - F.col("expected_balance")).cast("decimal(20,2)")
    return (p.withColumn("expected_balance", expected)
            .where(F.col("expected_balance").isNull() | (F.abs(diff) >= tol))
            .select("account_id", "trans_id", "trans_date", "direction", "amount", "prev_balance",
                    "balance", "expected_balance", diff.alias("diff")))


def late_arrival_report(trans: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per posting month: rows, late and very late arrivals, the longest lag, re-deliveries
    and repeated rows. One window per trans_id (a handful of copies each)."""
    d = C.parse_yymmdd("date", config)
    copies = Window.partitionBy("trans_id").orderBy("ingested_at")
    rows = trans.select("trans_id", "ingested_at", d.alias("d")).select(
        "trans_id", "ingested_at", "d",
        F.date_diff(F.to_date("ingested_at"), F.col("d")).alias("lag_days"),
        (F.col("ingested_at") > F.min("ingested_at").over(Window.partitionBy("trans_id"))).alias("redelivered"),
        (F.col("ingested_at") == F.lag("ingested_at").over(copies)).alias("repeat"))
    return rows.groupBy(F.trunc("d", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_days") > 2).alias("n_late"),
        F.count_if(F.col("lag_days") > 30).alias("n_very_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_if(F.col("redelivered")).alias("n_redelivered"),
        F.count_if(F.coalesce("repeat", F.lit(False))).alias("n_repeated"))


# joins and keys -------------------------------------------------------------
def join_fanout_audit(left: DataFrame, rights: dict[str, DataFrame], key: str) -> DataFrame:
    """Rows before and after an inner equi-join; the fan-out is counted, never built."""
    left_counts = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("nl"))
    n_left = left.agg(F.count(F.lit(1)).alias("n_left"))
    frames = []
    for name, right in rights.items():
        rc = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("nr"))
        joined = left_counts.join(rc, key).agg(F.sum(F.col("nl") * F.col("nr")).alias("n_joined"))
        frames.append(n_left.crossJoin(joined).select(
            F.lit(name).alias("right_table"), "n_left",
            F.coalesce("n_joined", F.lit(0)).cast("bigint").alias("n_joined"),
            (F.coalesce("n_joined", F.lit(0)) - F.col("n_left")).cast("bigint").alias("n_added")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def join_measure_inflation(closing: DataFrame, disp: DataFrame) -> DataFrame:
    """Total closing balance alone, over all client links and over owner links only."""
    links = disp.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_all"),
                                           F.count_if(F.col("type") == "OWNER").alias("n_owner"))
    alone = closing.agg(F.sum("closing_balance").cast("decimal(28,2)").alias("balance_alone"))
    joined = closing.join(links, "account_id").agg(
        F.sum(F.col("closing_balance") * F.col("n_all")).cast("decimal(28,2)").alias("all_links"),
        F.sum(F.col("closing_balance") * F.col("n_owner")).cast("decimal(28,2)").alias("owner_links"))
    t = alone.crossJoin(joined)
    all_l = F.coalesce("all_links", F.lit(0)).cast("decimal(28,2)")
    own = F.coalesce("owner_links", F.lit(0)).cast("decimal(28,2)")
    return t.select("balance_alone", all_l.alias("balance_all_links"), own.alias("balance_owner_links"),
                    F.try_divide((all_l - own).cast("double") * 100.0, own.cast("double")).alias("inflation_pct"))


def bad_dimension_impact(district: DataFrame, account: DataFrame, columns=("A12", "A15")) -> DataFrame:
    """Accounts in each district whose indicators do not parse, as a count and a share."""
    bad = non_numeric_rows(district, list(columns)).select(F.col("A1").alias("district_id"),
                                                          F.col("A2").alias("district_name"))
    per = account.groupBy("district_id").agg(F.count(F.lit(1)).alias("n"))
    total = account.agg(F.count(F.lit(1)).alias("total"))
    n = F.coalesce("n", F.lit(0))
    return bad.join(per, "district_id", "left").crossJoin(total).select(
        "district_id", "district_name", n.alias("n_accounts"), C.pct(n, "total").alias("pct_accounts"))


def preview(df: DataFrame, order_by, n: int = 3) -> DataFrame:
    """The first n rows in key order (a top-n per partition, then one merge)."""
    return df.orderBy(*order_by).limit(n)


def duplicate_key_example(df: DataFrame, key: str) -> DataFrame:
    """All rows of the most repeated key (ties: smallest key), if any key repeats."""
    top = (df.groupBy(key).agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
           .orderBy(F.col("k").desc(), F.col(key).asc_nulls_last()).limit(1).select(key))
    return df.join(F.broadcast(top), key, "left_semi").select(*df.columns)


# Percentiles reported by the approximate amount profile.
AMOUNT_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_quantiles(df: DataFrame, by: str, column: str, percentiles=AMOUNT_PERCENTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate percentiles of ``column`` per ``by`` value.

    Greenwald-Khanna summaries merge map-side; each result is a value of the group whose
    rank is within n / ``accuracy`` of the exact rank, and memory per group is bounded by
    ``accuracy``, whatever the group's size.
    """
    q = F.percentile_approx(column, list(percentiles), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in percentiles]
    per = df.groupBy(by).agg(F.count(column).alias("n"), q.alias("_q"))
    return per.select(by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
