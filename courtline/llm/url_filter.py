"""URL filtering by rules and by character language models.

Rules settle the URLs they fit.  The others are judged by two variable-order
Markov models, one of accepted and one of rejected URLs, learnt from the URLs
that the rules settle.  A URL is blocked if the rejected model explains it
clearly better: the difference of the log-likelihoods, divided by the length,
lies below a calibrated threshold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from courtline.llm.shared import written

# The longest context is one character shorter.
LONGEST = 6
START, END = "\x02", "\x03"
ALPHABET = 256
# One URL in so many sets the threshold and teaches nothing.
CALIBRATION = 5
BINS = 400
# URLs are judged in blocks of about so many characters, each with the n-grams that it needs.
BLOCK_CHARACTERS = 100_000


@dataclass(frozen=True)
class Rule:
    """Fits a host with all its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host (A-Z only) and path; both are empty without ``://`` and for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The fitting rule with the longest name, as (rule, allow), or null."""
    found = F.lit(None).cast("struct<rule string, allow boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all character n-grams by class, added up before they leave the task."""
    for batch in batches:
        counts = Counter()
        for address, allow in zip(batch.column("address").to_pylist(), batch.column("allow").to_pylist()):
            text = START + address + END
            counts.update((allow, text[i - n:i]) for i in range(1, len(text) + 1) for n in range(1, min(i, LONGEST) + 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in counts], pa.bool_()), pa.array([g for _, g in counts], pa.string()),
             pa.array(list(counts.values()), pa.int64())], names=["allow", "gram", "n"])


def model_table(settled: DataFrame) -> DataFrame:
    """Both models as one row per n-gram, learnt from (address, allow) rows.

    For each class: how often the n-gram occurs, how often any character
    follows it, and how many different ones do.  Every n-gram counts, however
    rare, so the table grows with the input and stays in Spark.
    """
    grams = (settled.mapInArrow(_grams, "allow boolean, gram string, n long")
             .groupBy("allow", "gram").agg(F.sum("n").alias("n")))
    itself = F.struct("gram", F.col("n").alias("count"), F.lit(0).cast("long").alias("total"), F.lit(0).alias("kind"))
    context = F.struct(F.expr("left(gram, length(gram) - 1)").alias("gram"), F.lit(0).cast("long").alias("count"),
                       F.col("n").alias("total"), F.lit(1).alias("kind"))
    both = grams.select("allow", F.explode(F.array(itself, context)).alias("of")).select("allow", "of.*")
    of = {"accepted": F.col("allow"), "rejected": ~F.col("allow")}
    return both.groupBy("gram").agg(*(F.sum(F.when(mine, F.col(c)).otherwise(0)).alias(f"{name}_{c}")
                                      for name, mine in of.items() for c in ("count", "total", "kind")))


class MarkovModel:
    """Next-character probabilities that fall back to shorter contexts where longer ones are rare."""

    def __init__(self, grams: list[str], counts: list[int], totals: list[int], kinds: list[int]):
        self.known = {g: found for g, *found in zip(grams, counts, totals, kinds) if any(found)}

    def probability(self, context: str, character: str) -> float:
        """Each context hands the weight of its distinct continuations to the next shorter one."""
        chance, never = 1 / ALPHABET, (0, 0, 0)
        for start in range(len(context), -1, -1):
            _, seen, kinds = self.known.get(context[start:], never)
            if not seen:
                break
            chance = (self.known.get(context[start:] + character, never)[0] + kinds * chance) / (seen + kinds)
        return chance


def _addresses(urls: pa.Table) -> list[str]:
    return [host + path for host, path in zip(urls.column("host").to_pylist(), urls.column("path").to_pylist())]


def _needed(urls: pa.Table) -> pa.Table:
    """The distinct n-grams of one block, with the empty context."""
    found = {""}
    for address in _addresses(urls):
        text = START + address + END
        found.update(text[i - n:i] for i in range(1, len(text) + 1) for n in range(1, min(i, LONGEST) + 1))
    return pa.table({"block": pa.array([urls.column("block")[0].as_py()] * len(found), pa.int64()),
                     "gram": pa.array(list(found), pa.string())})


def _ratios(urls: pa.Table, grams: pa.Table) -> pa.Table:
    """One block with the ratio of each URL."""
    names = grams.column("gram").to_pylist()
    accepted, rejected = (MarkovModel(names, *(grams.column(f"{name}_{c}").to_pylist() for c in ("count", "total", "kind")))
                          for name in ("accepted", "rejected"))
    known: dict[str, float] = {}

    def difference(gram: str) -> float:
        value = known.get(gram)
        if value is None:
            value = known[gram] = (math.log(accepted.probability(gram[:-1], gram[-1]))
                                   - math.log(rejected.probability(gram[:-1], gram[-1])))
        return value

    values = []
    for address in _addresses(urls):
        text = START + address + END
        total = sum(difference(text[max(0, i - LONGEST):i]) for i in range(2, len(text) + 1))
        values.append(total / (len(text) - 1) if address else 0.0)
    return urls.append_column("ratio", pa.array(values, pa.float64()))


def with_ratio(parts: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``ratio``: log-likelihood of accepted less rejected, for each character; empty addresses give zero.

    A block is joined with the model by its distinct n-grams, so one that
    occurs in every URL is looked up once for each block.
    """
    needed = parts.groupBy("block").applyInArrow(_needed, "block long, gram string")
    found = needed.join(model, "gram")
    schema = StructType([*parts.schema.fields]).add("ratio", DoubleType())
    return parts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_ratios, schema)


def threshold(held_back: DataFrame) -> float:
    """The ratio with the fewest errors on (allow, ratio) rows, both classes weighing the same."""
    place = F.least(F.greatest(F.round(F.col("ratio") * (BINS // 8)), F.lit(-BINS)), F.lit(BINS))
    errors = np.zeros((2, 2 * BINS + 1))
    for row in held_back.groupBy("allow", place.cast("int").alias("bin")).count().collect():
        errors[int(row["allow"]), row["bin"] + BINS] += row["count"]
    share = errors / np.maximum(errors.sum(axis=1, keepdims=True), 1)
    # Blocking all bins below each edge loses accepted URLs and leaves the rejected ones above it.
    wrong = np.r_[0, np.cumsum(share[1])] + 1 - np.r_[0, np.cumsum(share[0])]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    edge = best[len(best) // 2]
    return float((edge - BINS - 0.5) / (BINS // 8))


def judged_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id",
                url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``ratio``.

    ``rule`` names the longest fitting rule and gives the verdict, ``allow`` or
    ``block``.  Where it is null, the models decide.  Null urls and urls without
    ``://`` have an empty host and path, and are allowed.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    characters = urls.agg(F.sum(F.length("url"))).first()[0] or 0
    # Equal rows must not share a block, so rows are dealt by their position.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 + characters // BLOCK_CHARACTERS))
    host, path = host_and_path(F.col("url"))
    parts = urls.select("id", host.alias("host"), path.alias("path"), block.cast("long").alias("block"))
    parts = written(parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)), "urls")

    address = F.concat("host", "path")
    held_back = F.pmod(F.xxhash64(address), F.lit(CALIBRATION)) == 0
    settled = F.col("found").isNotNull() & (address != "")
    examples = parts.where(settled & ~held_back).select(address.alias("address"), F.col("found.allow").alias("allow"))
    if examples.select("allow").distinct().count() == 2:
        judged = written(with_ratio(parts, model_table(examples)), "ratios")
        least = threshold(judged.where(settled & held_back).select(F.col("found.allow").alias("allow"), "ratio"))
    else:
        # Without examples of both classes nothing is blocked.
        judged, least = parts.withColumn("ratio", F.lit(0.0)), -math.inf
    allowed = F.coalesce(F.col("found.allow"), F.col("ratio") >= least)
    return judged.select(F.col("id").alias(id_column), "host", "path", F.col("found.rule").alias("rule"),
                         F.when(allowed, "allow").otherwise("block").alias("verdict"), "ratio")
