"""Load validation figures for the song catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake import schema


def numeric_field_audit(songs: DataFrame, fields: tuple[str, ...] = schema.NUMERIC_SCALARS) -> DataFrame:
    """Per numeric scalar field: NULL, NaN, zero and -1 counts and the range
    of valid (neither NULL nor NaN) values, as doubles.

    Each row is turned into one ``(field, value)`` pair per field and the
    pairs are aggregated by field: a single scan, a partial aggregate with
    one group per field in every task, and a small final aggregate.
    """
    pairs = songs.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).cast("double").alias("v")) for n in fields]))
    )
    v = F.col("v")
    valid = F.when(v.isNotNull() & ~F.isnan(v), v)
    return pairs.groupBy("field").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(v.isNull()).cast("bigint").alias("n_null"),
        F.count_if(F.isnan(v)).cast("bigint").alias("n_nan"),
        F.count_if(v == 0).cast("bigint").alias("n_zero"),
        F.count_if(v == -1).cast("bigint").alias("n_minus_one"),
        F.min(valid).alias("min_value"),
        F.max(valid).alias("max_value"),
    )


def numeric_field_audit_sql(fields: tuple[str, ...] = schema.NUMERIC_SCALARS) -> str:
    """DuckDB SQL computing the same audit, one SELECT per field."""
    parts = []
    for name in fields:
        is_double = schema.BY_NAME[name].kind == "double"
        # The text round trip keeps DuckDB from folding isnan() to false from
        # Parquet statistics, which leave NaN out of min/max.
        nan = f"isnan({name}::VARCHAR::DOUBLE)" if is_double else "false"
        valid = f"CASE WHEN {name} IS NOT NULL AND NOT {nan} THEN {name}::DOUBLE END"
        parts.append(
            f"SELECT '{name}' AS field, count(*)::BIGINT AS n_rows, "
            f"count_if({name} IS NULL)::BIGINT AS n_null, count_if(coalesce({nan}, false))::BIGINT AS n_nan, "
            f"count_if({name} = 0)::BIGINT AS n_zero, count_if({name} = -1)::BIGINT AS n_minus_one, "
            f"min({valid}) AS min_value, max({valid}) AS max_value FROM songs"
        )
    return "\nUNION ALL\n".join(parts)


NUMERIC_FIELD_AUDIT_SQL = numeric_field_audit_sql()
