"""Allow and block rules for URLs as a sort-merge range join.

A host is written with its labels reversed (``www.example.com`` -> ``com.example.www.``),
so a host rule covers one interval of keys: the host itself and all its subdomains.
URLs are range-partitioned by key; every partition receives the rules whose
interval overlaps it and sweeps both in key order, keeping the nested rules that
are open at the current key on a stack.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLES_PER_PARTITION = 100


JUDGED = pa.schema([("id", pa.int64()), *((name, pa.string()) for name in ("host", "path", "rule", "verdict"))])


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Host labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(default: str):
    """Function that walks rows sorted by (part, key, kind) and judges the URLs among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_rules = None, []
        for batch in batches:
            judged = []
            for row_part, key, is_url, id_, host, path, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if row_part != part:
                    part, open_rules = row_part, []
                while open_rules and not key.startswith(open_rules[-1][0]):
                    open_rules.pop()
                if not is_url:
                    open_rules.append((key, path, rule, verdict))
                    continue
                fitting = [r for r in open_rules if path.startswith(r[1])]
                best = max(fitting, key=lambda r: (len(r[2]), len(r[0])), default=(None, None, None, default))
                judged.append((id_, host, path, *best[2:]))
            columns = zip(*judged) if judged else ((),) * len(JUDGED)
            yield pa.RecordBatch.from_arrays([pa.array(v, field.type) for v, field in zip(columns, JUDGED)], schema=JUDGED)
    return run


def _interval_parts(cuts: list[tuple[str, int]]):
    """Column functions: the part of a URL's place, and the first and last part of a rule's interval."""
    @F.udf("int", useArrow=True)
    def of_url(key: str, salt: int) -> int:
        return bisect_right(cuts, (key, salt))

    @F.udf("array<int>", useArrow=True)
    def of_rule(key: str) -> list[int]:
        return list(range(bisect_left(cuts, (key,)), bisect_left(cuts, (key[:-1] + chr(ord(key[-1]) + 1),)) + 1))

    return of_url, of_rule


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has the columns ``verdict`` and ``rule``.  A rule fits when the URL's
    host is the rule's host or one of its subdomains and the URL's path starts with
    the rule's path; the longest fitting rule wins, and of equally long ones the one
    with the longer host.  Without a fitting rule, ``rule`` is null and the verdict is
    ``default``.  A null URL, or one without ``://``, has an empty host and path.
    Repeated rows are judged alike; an empty table gives an empty result.

    Partition bounds come from a sample of keys, bounded by the number of
    partitions; they only balance the work.  They include the row id, so one URL
    that fills a large share of the table is spread over many partitions.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).cast("long").alias("id"), url_host(F.col(url)).alias("host"),
                        url_path(F.col(url)).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = urls.withColumn("salt", F.xxhash64("id"))
    wanted = parts * SAMPLES_PER_PARTITION
    sample = urls.select("key", "salt").sample(min(1.0, wanted / max(urls.count(), 1)), seed=1).orderBy("key", "salt").collect()
    of_url, of_rule = _interval_parts(sorted({tuple(sample[i * len(sample) // parts]) for i in range(1, parts)} if sample else ()))

    keyed = rules.select("verdict", "rule", F.substring_index("rule", "/", 1).alias("host")).distinct()
    keyed = keyed.withColumn("key", host_key(F.col("host")))
    rule_rows = keyed.select(
        F.explode(of_rule("key")).alias("part"), "key", F.lit(False).alias("is_url"), F.lit(0).cast("long").alias("id"),
        F.lit("").alias("host"), F.expr("substring(rule, length(host) + 1, length(rule))").alias("path"), "rule", "verdict")
    url_rows = urls.select(
        of_url("key", "salt").alias("part"), "key", F.lit(True).alias("is_url"), "id", "host", "path",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    swept = url_rows.unionByName(rule_rows).repartition(parts, "part").sortWithinPartitions("part", "key", "is_url")
    return swept.mapInArrow(_sweep(default), "id long, host string, path string, rule string, verdict string")
