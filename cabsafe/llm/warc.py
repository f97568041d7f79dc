"""Write pages as WARC archives and read them back as a table of payload chunks.

A record whose payload exceeds the chunk length is written in segments, as the format provides
(``continuation`` records), so neither writer nor reader holds a payload whole.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of payload in one segment.
CHUNK_CHARS = 1 << 18
#: Shorter payloads are stored again instead of referring to an equal one.
MIN_REVISIT_BYTES = 1000
SALTS = 32
END = "\r\n"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) with payload size, digest and, for revisits, the page stored whole.

    A NULL html is an empty payload. Of equal payloads the one with the largest page_id is stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))
    large = sized.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    stored = (
        large.groupBy("payload_digest", "payload_bytes").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1").drop("n").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    return (
        sized.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
        .join(stored, ["payload_digest", "payload_bytes", "salt"], "left")
        .withColumn("refers_to", F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")))
        .drop("salt", "stored_id")
    )


def write_archives(pages: DataFrame, folder: str) -> str:
    """Write the marked pages as WARC files under ``folder``; return the first lines of every record.

    The second line names the run, so these lines separate records whatever the payloads hold.
    """
    opening = f"WARC/1.0{END}WARC-Warcinfo-ID: <urn:uuid:{uuid.uuid4()}>{END}"
    revisit = F.col("refers_to").isNotNull()
    stored = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    chunks = F.greatest(F.ceil(F.length(stored) / CHUNK_CHARS), F.lit(1)).cast("int")
    rows = pages.withColumn("stored", stored).withColumn("chunks", chunks).withColumn("chunk", F.explode(F.sequence(F.lit(1), F.col("chunks"))))
    rows = rows.withColumn("body", F.substring("stored", (F.col("chunk") - 1) * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    kind = F.when(revisit, "revisit").when(F.col("chunk") > 1, "continuation").otherwise("response")
    url = F.regexp_replace("url", r"[\r\n]", "")
    record = F.concat(
        header("WARC-Type", kind), header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(":"), F.col("chunk"), F.lit(">"))),
        header("WARC-Target-URI", url), header("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("WARC-Segment-Number", F.col("chunk").cast("string")),
        F.when(revisit, F.concat(header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(":1>"))), header("X-Payload-Length", F.col("payload_bytes").cast("string")))).otherwise(""),
        header("Content-Length", F.octet_length("body").cast("string")), F.lit(END), F.col("body"), F.lit(END))
    # The writer ends each row with its line separator: the second blank line of the record.
    rows.select(F.concat(F.lit(opening), record).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)
    return opening


def read_chunks(spark: SparkSession, folder: str, opening: str) -> DataFrame:
    """The archives as rows of page_id, chunk number, header fields and payload bytes."""
    rows = spark.read.option("lineSep", opening).text(folder).where("value != ''")
    split = F.instr("value", END + END)
    head = F.substring(F.col("value"), F.lit(1), split + 1)
    field = lambda name, pattern: F.regexp_extract(head, rf"(?:^|\r\n){name}: {pattern}\r\n", 1)
    rest = F.length("value") - split - 3 - 2 * len(END)
    return rows.select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+):\d+>").cast("long").alias("page_id"),
        field("WARC-Segment-Number", r"(\d+)").cast("int").alias("chunk"),
        field("WARC-Type", r"(\w+)").alias("kind"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("declared"),
        F.expr("try_cast(nullif(regexp_extract(substring(value, 1, instr(value, '\\r\\n\\r\\n') + 1), 'WARC-Refers-To: <urn:page:(-?[0-9]+)', 1), '') as bigint)").alias("refers_to"),
        F.expr("try_cast(nullif(regexp_extract(substring(value, 1, instr(value, '\\r\\n\\r\\n') + 1), 'X-Payload-Length: ([0-9]+)', 1), '') as bigint)").alias("full_bytes"),
        F.encode(F.substring(F.col("value"), split + 4, rest), "UTF-8").alias("body"))


def payload_digests(chunks: DataFrame) -> DataFrame:
    """One row per record; size and SHA-1 are carried from chunk to chunk in order.

    A payload that differs from its declared digest raises an error.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = None
        size, rows = 0, []

        def close() -> None:
            page_id, kind, declared, refers_to, full = key
            if kind == "revisit":
                rows.append((page_id, full, declared, kind, refers_to))
            elif digest.hexdigest() != declared:
                raise ValueError(f"payload of page {page_id} differs from its digest")
            else:
                rows.append((page_id, size, declared, "response", None))

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
            rows.clear()
            return batch

        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            cols = [batch.column(n) for n in ("page_id", "chunk", "kind", "declared", "refers_to", "full_bytes", "body")]
            for i in range(batch.num_rows):
                page_id, chunk, kind, declared, refers_to, full = (c[i].as_py() for c in cols[:6])
                if chunk == 1:
                    if key:
                        close()
                    key, digest, size = (page_id, kind, declared, refers_to, full), hashlib.sha1(), 0
                body = cols[6][i].as_buffer()
                digest.update(body)
                size += len(body)
            if rows:
                yield flush()
        if key:
            close()
            yield flush()

    ordered = chunks.repartition("page_id").sortWithinPartitions("page_id", "chunk")
    return ordered.mapInArrow(fold, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
