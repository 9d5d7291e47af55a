"""Select, filter and reshape DataFrames. Column names are resolved literally."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tassel.functions.columns import ColumnOrName, as_column, as_columns
from tassel.functions.numbers import finite_or_null

# Keys and years are stored as bigint and smallint, so these types match only measurement columns.
MEASUREMENT_TYPES = ("int", "float", "double")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns without deduplicating rows."""
    return df.select(*as_columns(columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, which allows two names to be swapped."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def select_numeric(
    df: DataFrame, dtypes: Sequence[str] = MEASUREMENT_TYPES
) -> DataFrame:
    """Select columns of the given data types, in schema order."""
    return select_columns(df, [name for name, dtype in df.dtypes if dtype in dtypes])


def filter_class(df: DataFrame, column: str, *classes: str) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``classes``."""
    return df.where(as_column(column).isin(*classes))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns."""
    dtypes = dict(df.dtypes)
    for name in columns:
        value = (
            finite_or_null(name)
            if dtypes[name] in ("float", "double")
            else as_column(name)
        )
        df = df.where(value.isNotNull())
    return df


def cast_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, preserving column order. Non-numeric strings become null."""
    return df.withColumns(
        {name: as_column(name).try_cast("double") for name in columns}
    )


def sort_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` in ascending order, nulls first."""
    return df.orderBy(*as_columns(keys))


def preview(df: DataFrame, order_by: Sequence[str], rows: int = 20) -> DataFrame:
    """Return the first ``rows`` rows sorted by ``order_by``.

    If the leading sort key is an integer, it is scanned alone to find an upper bound. Predicate
    pushdown then lets Parquet skip the other columns in row groups with no matching rows.
    """
    leading_key = as_column(order_by[0])
    if isinstance(df.schema[order_by[0]].dataType, IntegralType):
        first_keys = [
            key for (key,) in df.select(leading_key).orderBy(leading_key).take(rows)
        ]
        if first_keys:
            df = df.where(leading_key.isNull() | (leading_key <= F.lit(first_keys[-1])))
    return sort_by(df, order_by).limit(rows)


def rows_to_json(
    df: DataFrame,
    json_keys: Mapping[str, str] | None = None,
    keep_columns: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Serialize each row to a single-line JSON object in a ``json`` column after ``keep_columns``.

    ``json_keys`` maps column names to JSON keys; by default, all columns are included.
    Null values are omitted, and NaN and infinite values are written as strings.
    """
    json_keys = json_keys or {name: name for name in df.columns}
    fields = F.struct(
        *[as_column(name).alias(json_key) for name, json_key in json_keys.items()]
    )
    encoded = F.to_json(fields, {"ignoreNullFields": "true"})
    return df.select(*as_columns(keep_columns), encoded.alias("json"))


def stack_columns(
    df: DataFrame,
    columns: Sequence[ColumnOrName],
    keep_columns: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep_columns``, a zero-based ``column_no`` and ``value``.

    Grouping by ``column_no`` summarizes any number of columns in one scan with one small
    aggregate. A wide aggregation of a hundred sums would disable whole-stage codegen.
    """
    exploded = F.posexplode(F.array(*as_columns(columns))).alias("column_no", "value")
    return df.select(*as_columns(keep_columns), exploded)


def stack_numbers(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Apply ``stack_columns`` with values cast to double and non-finite values set to null."""
    double_columns = [as_column(name).cast("double") for name in columns]
    return stack_columns(df, double_columns, keep_columns).withColumn(
        "value", finite_or_null("value")
    )
