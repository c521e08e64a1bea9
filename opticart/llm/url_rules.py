"""URL filter by mined association rules.

Labelled URLs become sets of tokens.  Spark's parallel FP-growth finds the combinations that are frequent with a
label; those that imply it with enough confidence become rules, without rules that a shorter one already covers.
Tokens that always occur together are mined as one item.  Rules are a table that URLs join on each rule's rarest item.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opticart.session import work_dir

# Tokens are words of letters, so a label with this mark is never taken for one.
LABEL_MARK = "="
BLOCK_ROWS = 4096
RULE = "key string, items array<string>, label string, confidence double, support long"


class MinedRules(NamedTuple):
    """``items``: the item that each token counts as; ``rules``: key (the rarest item), items, label, confidence, support."""

    items: DataFrame
    rules: DataFrame


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path in lower case, with digits left out."""
    return F.array_distinct(F.filter(F.split(F.lower(F.concat_ws(" ", host, path)), r"[^\p{L}]+"), lambda x: x != ""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the (host/path, verdict) ``rules`` that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's; the list is short configuration.
    """
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _stored(rows: DataFrame) -> DataFrame:
    path = f"{work_dir(rows.sparkSession, 'url-rules')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _met(asked: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``asked`` with each ``rule`` whose items are all among theirs."""
    rules = rules.select("key", F.struct("items", "label", "confidence").alias("rule"))
    return asked.withColumn("key", F.explode("items")).join(rules, "key").where(F.size(F.array_except("rule.items", "items")) == 0)


def _combinations(sets: DataFrame, items: DataFrame, least: int, confidence: float) -> DataFrame:
    """Rules of two and more items, mined with FP-growth.

    Items that occur with one label only have a rule of their own that no combination betters, and rows with fewer
    than two other items hold no combination: both are left out.
    """
    spark, partitions = sets.sparkSession, int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = items.where("best.n < total").select("token", "item")
    baskets = sets.select("*", F.explode("tokens").alias("token")).join(mixed, "token").groupBy("tokens", "label", "n").agg(
        F.collect_set("item").alias("items")).where("size(items) > 1")
    label = F.concat(F.lit(LABEL_MARK), "label")
    baskets = _stored(baskets.groupBy(F.array_append(F.array_sort("items"), label).alias("items")).agg(F.sum("n").alias("n")))
    total = baskets.agg(F.sum("n")).first()[0]
    if total is None:
        return spark.createDataFrame([], RULE)
    # Equal rows are counted by FP-growth itself; they are written out in blocks, spread over the tasks.
    blocks = baskets.select("items", "n", F.explode(F.expr(f"sequence(0, (n - 1) div {BLOCK_ROWS})")).alias("block")).repartition(partitions)
    rows = blocks.select("items", F.explode(F.expr(f"sequence(1, least({BLOCK_ROWS}, n - block * {BLOCK_ROWS}))")).alias("copy")).select("items")
    # Half a row less keeps rounding from raising the least count.
    mined = FPGrowth(minSupport=min(1.0, (least - 0.5) / total), minConfidence=confidence, numPartitions=partitions).fit(rows)
    implied = F.col("consequent")[0]
    rules = _stored(mined.associationRules.where(implied.startswith(LABEL_MARK) & (F.size("antecedent") > 1)).select(
        F.array_sort("antecedent").alias("items"), F.substring(implied, len(LABEL_MARK) + 1, 1 << 30).alias("label"), "confidence",
        F.round(F.col("support") * total).cast("long").alias("support")))
    sizes = items.where("item = token").select("item", "total")
    return rules.withColumn("item", F.explode("items")).join(sizes, "item").groupBy("items", "label", "confidence", "support").agg(
        F.min(F.struct("total", "item"))["item"].alias("key")).select("key", "items", "label", "confidence", "support")


def mine_rules(labelled: DataFrame, least: int = 3, confidence: float = 0.9) -> MinedRules:
    """Association rules from rows with ``tokens`` and ``label``.

    A rule needs ``least`` rows that it is right about, however many others there are, so that rare hosts get rules too.
    All tokens of a row count.  Tokens that occur in the same labelled rows are one item, so that a long path that many
    URLs share does not make all its subsets.
    """
    rows = labelled.where("label IS NOT NULL AND size(tokens) > 0")
    sets = _stored(rows.groupBy(F.array_sort("tokens").alias("tokens"), "label").agg(F.count("*").alias("n")))
    words = sets.select(F.explode("tokens").alias("token"), "label", "n", F.xxhash64("tokens", "label").alias("place"))
    words = words.groupBy("token", "label").agg(F.sum("n").alias("n"), F.bit_xor("place").alias("places")).groupBy("token").agg(
        F.sum("n").alias("total"), F.max(F.struct("n", "label")).alias("best"), F.bit_xor("places").alias("places"))
    together = Window.partitionBy("total", "best", "places")
    items = _stored(words.where(F.col("best.n") >= least).withColumn("item", F.min("token").over(together)).drop("places"))
    single = items.where("item = token").select(
        F.col("item").alias("key"), F.array("item").alias("items"), "best.label",
        (F.col("best.n") / F.col("total")).alias("confidence"), F.col("best.n").alias("support"))
    found = _stored(single.where(F.col("confidence") >= confidence).union(_combinations(sets, items, least, confidence)))
    covered = _met(found.where("size(items) > 1").select("items", "label", "confidence"), found).where(
        "size(rule.items) < size(items) AND rule.label = label AND rule.confidence >= confidence")
    return MinedRules(items.select("token", "item"), _stored(found.join(covered.select("items").distinct(), "items", "left_anti")))


def learned_verdicts(sets: DataFrame, mined: MinedRules) -> DataFrame:
    """For each distinct ``tokens`` that meets a rule, the most confident one's label as ``learned``; block comes after
    allow in ties."""
    best = F.max(F.struct("rule.confidence", "rule.label"))
    asked = sets.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(mined.items, "token").groupBy("tokens").agg(
        F.collect_set("item").alias("items"))
    return _met(asked, mined.rules).groupBy("tokens").agg(best["label"].alias("learned"))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow",
    **mining,
) -> DataFrame:
    """Judge every URL: by the longest fitting rule, else by rules mined from the URLs that a rule fits.

    Tokens that the given rules name are left out of mining, as they only repeat those rules.

    Returns the id column, host, path, rule (null where none fits), verdict and tokens.  Null URLs and those
    without ``://`` have empty host and path and get ``otherwise``; repeated rows are judged each; other columns
    are ignored.
    """
    parts = pages.select(F.col(id_col).alias("key"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    known = F.array(*(F.lit(t) for t in sorted({t for rule, _ in rules for t in re.findall(r"[^\W\d_]+", rule.lower())}))).cast("array<string>")
    parts = parts.withColumn("tokens", F.array_except(url_tokens(F.col("host"), F.col("path")), known))
    given = F.lit(None).cast("string")
    for rule, verdict in rules:
        given = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(given)
    parts = parts.withColumn("label", given)
    sets = parts.where("label IS NULL").select(F.array_sort("tokens").alias("tokens"))
    learned = _stored(learned_verdicts(sets, mine_rules(parts, **mining))).withColumnRenamed("tokens", "sorted")
    return parts.join(learned, F.array_sort("tokens") == F.col("sorted"), "left").select(
        F.col("key").alias(id_col), "host", "path", "rule", F.coalesce("label", "learned", F.lit(otherwise)).alias("verdict"), "tokens")
