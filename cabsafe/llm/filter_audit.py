"""How document filters overlap: what each one removes, in every order in which they can be applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabsafe.session import checkpoint_dir

FILTERS = "ABCDE"

#: Each level of the recursion adds one unused filter to every order so far and appends that step's figures.
#: A cell holds the counts of the documents of a part that fail the same filters.
ORDERS_SQL = """
WITH RECURSIVE walk (part, filter_order, applied, steps) AS (
    SELECT part, '', 0, CAST(array() AS array<struct<
        step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint>>)
    FROM {cells}
    UNION ALL
    SELECT part, concat(filter_order, substr(:filters, b + 1, 1)), applied | bit, concat(steps, array(named_struct(
        'step', length(filter_order) + 1,
        'kept', aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | bit) = 0, c.docs, 0L)),
        'removed', aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | bit) = bit, c.docs, 0L)),
        'redundant', aggregate(cells, 0L, (n, c) -> n + if(c.failed & bit != 0 AND c.failed & applied != 0, c.docs, 0L)),
        'unique_fails', aggregate(cells, 0L, (n, c) -> n + if(c.failed = bit, c.docs, 0L)),
        'good_lost', aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | bit) = bit, c.good, 0L)),
        'toxic_lost', aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | bit) = bit, c.toxic, 0L)))))
    FROM (
        SELECT w.*, c.cells, b, shiftleft(1, b) AS bit
        FROM walk w JOIN {cells} c USING (part)
        LATERAL VIEW explode(filter(sequence(0, length(:filters) - 1), i -> w.applied & shiftleft(1, i) = 0)) AS b
    )
)
SELECT part, filter_order, inline(steps) FROM (SELECT * FROM walk LIMIT ALL) WHERE length(filter_order) = length(:filters)
"""


def failed_filters(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, part (its language) and failed, with bit i set for the i-th filter it fails.

    A: under 200 words. B: less than half of the words are distinct. C: over 3 % capitals from A to Z.
    D: one of ``#$%&*|``. E: a document with a smaller id has the same text. A NULL text counts as
    empty and a NULL language as ''. A document without an id never fails E, nor do rows that repeat
    the smallest id.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
    )
    n_words = F.size("words")
    tests = [
        n_words < 200,
        100 * F.size(F.array_distinct("words")) < 50 * n_words,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    failed = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    # Text digests meet again by id and not by text, so that a text of very many copies stays spread.
    known = measured.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")).checkpoint()
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return known.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << len(tests)).otherwise(0)).alias("failed")
    )


def filter_orders(failed: DataFrame, labels: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Figures of every step of every order of the filters, for each part of the documents.

    Columns: part, filter_order, step, and the numbers of documents kept after the step, removed by it,
    failing its filter but removed before (redundant), failing that filter alone (unique_fails), and lost
    with a label of good quality or toxicity; shapley sums what the filter removes over all orders.
    Documents without a label count as neither good nor toxic.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    cells = (
        failed.join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("cells"))
        .checkpoint()
    )
    steps = failed.sparkSession.sql(ORDERS_SQL, args={"filters": "".join(filters)}, cells=cells)
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(same_filter))
