"""Linear gap filling by row position within groups, for groups of any size.

A NULL at row position ``i`` between the nearest known values ``a`` at ``p`` and ``b`` at ``q`` of its
group becomes ``a + (b - a) * (i - p) / (q - p)``; NULLs before the first or after the last known value
take that value, and a group with no known value keeps NULL. Positions count rows, not time.

Plan: every row gets its position in the global order (group key first, see ``number_rows``), so the
rows of one group are consecutive. Positions are cut into blocks of ``block_rows``, and each block is
filled by itself, with array operations over all its groups at once; no task holds more than one block
of a long group. Only groups that reach over a block edge need known values from other blocks: these
are carried in from a summary with one row per such group and block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsafe.operators.numbering import number_rows

DEFAULT_BLOCK_ROWS = 1 << 17


def _block_filler(key: str, columns: Sequence[str], names: Sequence[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that fills one block of rows, given the values carried into it from other blocks."""

    def fill(rows: pa.Table, carried: pa.Table) -> pa.Table:
        rows = rows.sort_by("_ip_pos")
        n = rows.num_rows
        at = np.arange(n)
        pos = rows["_ip_pos"].to_numpy()
        codes = rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        edges = np.flatnonzero(np.diff(codes)) + 1
        group = np.searchsorted(edges, at, side="right")
        first = np.concatenate([[0], edges])[group]
        last = np.concatenate([edges - 1, [n - 1]])[group]
        outside = [(np.searchsorted(pos, c["_ip_first"]), c) for c in carried.to_pylist()]
        out = rows.select(names)
        for name in columns:
            missing = rows[name].is_null().to_numpy()
            gaps = np.flatnonzero(missing)
            if not gaps.size:
                continue
            values = rows[name].fill_null(0.0).to_numpy().copy()
            before = np.maximum.accumulate(np.where(missing, -1, at))[gaps]
            after = np.minimum.accumulate(np.where(missing, n, at)[::-1])[::-1][gaps]
            has_before, has_after = before >= first[gaps], after <= last[gaps]
            after = np.minimum(after, n - 1)
            a, p, b, q = values[before], pos[before], values[after], pos[after]
            for start, c in outside:
                inside = first[gaps] == start
                if c[f"_ip_cpp_{name}"] is not None:
                    use = inside & ~has_before
                    a[use], p[use] = c[f"_ip_cpv_{name}"], c[f"_ip_cpp_{name}"]
                    has_before |= use
                if c[f"_ip_cnp_{name}"] is not None:
                    use = inside & ~has_after
                    b[use], q[use] = c[f"_ip_cnv_{name}"], c[f"_ip_cnp_{name}"]
                    has_after |= use
            values[gaps] = np.where(has_before, a, b)
            both = has_before & has_after
            a, p, b, q = a[both], p[both], b[both], q[both]
            with np.errstate(all="ignore"):
                values[gaps[both]] = a + (b - a) * (pos[gaps[both]] - p) / (q - p)
            missing[gaps] = ~(has_before | has_after)
            filled = pa.array(values, pa.float64(), mask=missing, from_pandas=False)
            out = out.set_column(names.index(name), name, filled)
        return out

    return fill


def interpolate_linear(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    columns: Sequence[str],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Fill NULLs of ``columns`` within each ``key`` group, rows ordered by ``order``.

    ``order`` must make the row order total within a group (end it with a unique column). Filled
    columns become DOUBLE; known values are kept as they are. NULL keys form one group.
    """
    columns = list(columns)
    numbered = number_rows(
        df, [F.col(key).asc_nulls_last(), *order], name="_ip_pos", partitions=partitions
    )
    # Plain, non-NULL group columns (value and NULL flag) let the join below match on equality.
    key_type = df.schema[key].dataType
    rows = numbered.withColumns(
        {c: F.col(c).cast("double") for c in columns}
    ).withColumns(
        {
            "_ip_blk": F.floor((F.col("_ip_pos") - 1) / F.lit(block_rows)),
            "_ip_k": F.coalesce(F.col(key), F.lit(0).cast(key_type)),
            "_ip_n": F.col(key).isNull(),
        }
    )

    group = ["_ip_k", "_ip_n", "_ip_blk"]
    def known_pos(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col("_ip_pos"))

    # At most one group reaches over each block edge, so this list is no longer than that of the blocks.
    blocks = rows.groupBy("_ip_k", "_ip_n").agg(F.min("_ip_blk").alias("_ip_lo"), F.max("_ip_blk").alias("_ip_hi"))
    long = blocks.where(F.col("_ip_lo") < F.col("_ip_hi")).select("_ip_k", "_ip_n")
    summary_aggs = [F.min("_ip_pos").alias("_ip_first")]
    for c in columns:
        summary_aggs += [
            F.max_by(F.col(c), known_pos(c)).alias(f"_ip_lv_{c}"),
            F.max(known_pos(c)).alias(f"_ip_lp_{c}"),
            F.min_by(F.col(c), known_pos(c)).alias(f"_ip_fv_{c}"),
            F.min(known_pos(c)).alias(f"_ip_fp_{c}"),
        ]
    summary = rows.join(F.broadcast(long), ["_ip_k", "_ip_n"], "left_semi").groupBy(*group).agg(*summary_aggs)
    earlier = (
        Window.partitionBy("_ip_k", "_ip_n")
        .orderBy(F.col("_ip_blk").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later = (
        Window.partitionBy("_ip_k", "_ip_n")
        .orderBy(F.col("_ip_blk").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = {}
    for c in columns:
        carries[f"_ip_cpv_{c}"] = F.last(F.col(f"_ip_lv_{c}"), ignorenulls=True).over(earlier)
        carries[f"_ip_cpp_{c}"] = F.last(F.col(f"_ip_lp_{c}"), ignorenulls=True).over(earlier)
        carries[f"_ip_cnv_{c}"] = F.last(F.col(f"_ip_fv_{c}"), ignorenulls=True).over(later)
        carries[f"_ip_cnp_{c}"] = F.last(F.col(f"_ip_fp_{c}"), ignorenulls=True).over(later)
    carried = summary.select(F.col("_ip_blk").alias("_ip_to"), "_ip_first", *[e.alias(n) for n, e in carries.items()])

    schema = T.StructType(
        [T.StructField(f.name, T.DoubleType() if f.name in columns else f.dataType) for f in df.schema.fields]
    )
    return (
        rows.select(*df.columns, "_ip_pos", "_ip_blk")
        .groupBy("_ip_blk")
        .cogroup(carried.groupBy("_ip_to"))
        .applyInArrow(_block_filler(key, columns, df.columns), schema)
    )
