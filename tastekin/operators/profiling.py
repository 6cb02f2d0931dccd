"""Column statistics of a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tastekin.functions.numbers import finite_or_null


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Compute counts and numeric statistics or string min/max in one pass, one row per column.

    NaN and infinite values count as missing.
    """
    column_stats = []
    for field in df.schema:
        numeric_col = F.lit(None).cast("double")
        string_col = F.lit(None).cast("string")
        if isinstance(field.dataType, NumericType):
            value = numeric_col = finite_or_null(f"`{field.name}`")
        else:
            value = string_col = F.col(field.name).cast("string")
        column_stats.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.count(value).alias("filled"),
                F.count_if(value.isNull()).alias("missing"),
                F.avg(numeric_col).alias("mean"),
                F.stddev_samp(numeric_col).alias("stddev"),
                F.min(numeric_col).alias("min_number"),
                F.max(numeric_col).alias("max_number"),
                F.min(string_col).alias("min_text"),
                F.max(string_col).alias("max_text"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
