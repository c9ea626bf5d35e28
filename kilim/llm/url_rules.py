"""Judge URLs by rules for hosts and paths: a range join by one sorted sweep.

A host is written with its labels reversed (``www.example.net`` as ``net.example.www.``), so a rule
for a host covers one interval of keys, which holds the host and all its subdomains. In a sorted
sweep, the rules that cover the present URL are a stack: each lies within the one below it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
#: Keys looked at for each task to find where to cut the order.
SAMPLED = 50


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    part = [F.coalesce(F.regexp_extract(url, PARTS, i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], UPPER, LOWER), part[1]


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(urls: DataFrame, rules: DataFrame, row_id: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """(row_id, host, path, rule, verdict) of every URL.

    ``rules`` has host, path (null or empty: all) and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest host wins, then the longest
    path, then the verdict first in the alphabet. URLs that no rule fits, null ones among them,
    get no rule and the verdict ``otherwise``. Repeated rows are judged one by one.

    The order of all keys is cut at keys taken from a sample, one cut for each shuffle partition. Rules go
    to every stretch that they reach into. Path and id are part of a URL's key, so a host
    or URL with very many rows spreads over several stretches.
    """
    spark = urls.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(url)
    asked = urls.select(F.col(row_id).alias("id"), host.alias("host"), path.alias("path"))
    asked = asked.withColumn("key", host_key(F.col("host")))
    asked = asked.withColumn("spot", F.concat("key", F.lit("/"), "path", F.lit("\0"), F.hex(F.xxhash64("id"))))
    share = min(1.0, SAMPLED * parts / max(1, urls.count()))
    seen = sorted(r[0] for r in asked.select("spot").sample(share, seed=1).collect())
    cuts = [seen[i * len(seen) // parts] for i in range(1, parts)] if seen else []

    @F.udf("int")
    def stretch(spot: str) -> int:
        return bisect_right(cuts, spot)

    lower = F.translate("host", UPPER, LOWER)
    known = rules.where("host is not null").select(F.lit(None).cast(urls.schema[row_id].dataType).alias("id"), lower.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    known = known.distinct().withColumn("key", host_key(F.col("host"))).withColumn("spot", F.col("key"))
    last = stretch(F.concat("key", F.lit("\U0010ffff")))
    known = known.withColumn("part", F.explode(F.sequence(stretch("key"), last)))
    rows = asked.withColumns({"verdict": F.lit(None).cast("string"), "part": stretch("spot")}).withColumn("is_rule", F.lit(False))
    both = rows.unionByName(known.withColumn("is_rule", F.lit(True)))
    swept = both.repartition(parts, "part").sortWithinPartitions("part", "spot", F.desc("is_rule"), "path", F.desc("verdict"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, stack = None, []  # (host key, host, rules by path, lengths of their paths)
        for batch in batches:
            ids, found = [], []
            columns = [batch.column(c).to_pylist() for c in ("host", "path", "key", "verdict", "part", "is_rule")]
            for i, (host, path, key, verdict, part, is_rule) in enumerate(zip(*columns)):
                if part != now:
                    now, stack = part, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_rule:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}, set()))
                    stack[-1][2][path] = verdict
                    stack[-1][3].add(len(path))
                    continue
                fits = ((h, path[:n], by[path[:n]]) for _, h, by, sizes in reversed(stack) for n in sorted(sizes, reverse=True) if path[:n] in by)
                rule = next(fits, None)
                ids.append(i)
                found.append((rule[0] + (rule[1] or "/"), rule[2]) if rule else (None, otherwise))
            kept = batch.take(pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(c) for c in ("id", "host", "path")), *(pa.array([f[i] for f in found], pa.string()) for i in (0, 1))],
                names=[row_id, "host", "path", "rule", "verdict"],
            )

    kind = urls.schema[row_id].dataType.simpleString()
    return swept.mapInArrow(sweep, f"`{row_id}` {kind}, host string, path string, rule string, verdict string")
