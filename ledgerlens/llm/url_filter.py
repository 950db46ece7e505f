"""URL filter: allow and block rules on hosts and paths, found through a blocked Bloom filter.

A rule names a host and the start of a path, written together (``example.com/en/``); it fits
its host, all subdomains, and every path with that start. A URL is turned into one canonical
key for each shape that rules have (number of host labels, length of path). The Bloom filter of
the rules' keys passes few of them on to the exact hash join, which removes its false positives;
the longest rule that fits decides.

The filter is a table of 512-bit blocks: a key's hash picks one block and one bit in each of its
eight words. It has ``MAX_BLOCKS`` blocks at most (64 MB), so it can always be broadcast; a
longer list makes it pass on more keys, never a wrong verdict.

Defined cases: a null URL, or one without ``://``, has an empty host and path and fits no rule;
without a fitting rule a URL is not listed and so allowed; of equal rules with both verdicts,
block wins; rules that lack the text or the verdict are ignored; repeated rows each get a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 32
WORDS = 8


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _masks(key: Column) -> list[Column]:
    """The key's bit in each word of its block."""
    bits = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(WORDS)]


def bloom_blocks(keys: DataFrame, n_blocks: int) -> DataFrame:
    """(block, w0 to w7): the filter of ``keys.key``."""
    masks = _masks(F.col("key"))
    return keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block")).agg(
        *[F.bit_or(m).alias(f"w{i}") for i, m in enumerate(masks)])


def possible_hits(rows: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """The rows whose ``key`` the filter may hold."""
    hit = F.lit(True)
    for i, mask in enumerate(_masks(F.col("key"))):
        hit &= F.col(f"w{i}").bitwiseAND(mask) != 0
    return (rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)))
            .join(F.broadcast(blocks), "block").where(hit).drop("block", *[f"w{i}" for i in range(WORDS)]))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``; ``rules`` has (rule, verdict),
    verdict being allow or block. Longer rules win; of equally long ones, the longer host."""
    listed = (rules.where("rule is not null and verdict in ('allow', 'block')")
              .withColumn("host", _lower(F.substring_index("rule", "/", 1)))
              .withColumn("start", F.expr("substring(rule, length(host) + 1)"))
              .groupBy(F.concat("host", "start").alias("key"))
              .agg(F.max("verdict").alias("verdict"), F.min("rule").alias("rule"),
                   F.max(_labels(F.col("host"))).alias("labels"), F.max(F.length("start")).alias("depth"),
                   F.max(F.length("host")).alias("width")))
    # Shapes are few, however long the list: a host has few labels and a path has a bounded length.
    shapes = listed.select("labels", "depth").distinct().collect()
    n_blocks = min(MAX_BLOCKS, listed.count() // KEYS_PER_BLOCK + 1)
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    keys = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when((_labels(F.col("host")) >= s.labels) & (F.length("path") >= s.depth) & (F.col("host") != ""),
               F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.depth))) for s in shapes]))
    hits = (possible_hits(rows.withColumn("key", F.explode(keys)), bloom_blocks(listed, n_blocks), n_blocks)
            .join(listed, "key")
            .select("id", "host", "path", F.lit(0).alias("copies"), F.struct(
                F.length("key").alias("length"), "width", "rule", "verdict").alias("fit")))
    fit = hits.schema["fit"].dataType
    each = rows.select("id", "host", "path", F.lit(1).alias("copies"), F.lit(None).cast(fit).alias("fit"))
    judged = each.unionByName(hits).groupBy("id", "host", "path").agg(F.sum("copies").alias("copies"), F.max("fit").alias("fit"))
    return (judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.lit("allow")).alias("verdict")))
