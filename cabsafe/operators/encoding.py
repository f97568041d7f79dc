"""Integer codes for text categories, fitted from the data and stored beside the curated table.

A code is the 0-based position of a value among the column's distinct non-NULL values in code-point
order (Spark compares strings by their UTF-8 bytes, which orders them by code point). NULL gets no code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsafe.operators.numbering import number_rows


def fit_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Code dictionary of ``columns``: column_name, value, code.

    All distinct values are numbered together by a range-partitioned sort; a column's codes count
    from its first number, so a column may have any number of values.
    """
    parts = [
        df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).where(F.col("value").isNotNull())
        for c in columns
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    numbered = number_rows(values.distinct(), [F.col("column_name").asc(), F.col("value").asc()], "place")
    first = numbered.groupBy("column_name").agg(F.min("place").alias("first"))
    return numbered.join(first, "column_name").select(
        "column_name", "value", (F.col("place") - F.col("first")).cast("int").alias("code")
    )


def apply_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` by its code (INT); NULL and unknown values become NULL."""
    out = df
    for c in columns:
        table = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")
        )
        out = (
            out.join(table, out[c].cast("string") == F.col(f"_v_{c}"), "left")
            .withColumn(c, F.col(f"_c_{c}"))
            .drop(f"_v_{c}", f"_c_{c}")
        )
    return out


def decode_values(column, names: Sequence[str] | Mapping[int, str]):
    """Column that maps integer codes to names from a fixed list; other codes become their digits."""
    if not isinstance(names, Mapping):
        names = dict(enumerate(names))
    lookup = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    code = F.col(column) if isinstance(column, str) else column
    return F.coalesce(lookup[code.cast("int")], code.cast("string"))
