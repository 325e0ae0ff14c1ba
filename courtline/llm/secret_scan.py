"""Secrets in texts, told apart from widely copied examples by how many owners hold them.

Patterns name what may be a secret.  Some patterns are strict enough to report
every match.  Others also match harmless text, such as checksums and sample
keys that people copy from manuals.  For those the whole corpus is asked: each
value is hashed, and its hash is counted over distinct repositories and owners.
A value that only few owners hold looks like a live credential; one that many
hold is an example.

Everything runs in Spark's own SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.shared import written


class Kind(NamedTuple):
    """A pattern; ``group`` holds the secret, which must have ``at_least`` characters.

    A match that is too short still uses up its text.
    """
    name: str
    pattern: str
    group: int = 0
    at_least: int = 1


# Every match is reported.  A run of letters that is too short for the last two holds no longer one,
# so the least length can stand in their patterns.
CERTAIN = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", r"[0-9a-f]{32,}"),
)
# Reported only if few owners hold the value.
POSSIBLE = (
    Kind("issued", r"\b(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}"),
    Kind("mixed", r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])"
                  r"[A-Za-z0-9_-]{24,128}(?![A-Za-z0-9+/_-])"),
)
MOST_OWNERS = 2
MATCHES = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"
# Lengths summed at once; keeps running sums cheap in texts with very many matches.
BLOCK = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _sums_before(lengths: Column) -> Column:
    """For each element the sum of those before it."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK)))

    def within(blocks: Column) -> Column:
        return _let(F.transform(blocks, _total), lambda totals: F.flatten(F.transform(
            blocks, lambda block, b: _let(_total(F.slice(totals, F.lit(1), b)), lambda start: F.transform(
                block, lambda _, i: start + _total(F.slice(block, F.lit(1), i)))))))

    return _let(blocks, within)


def matches(text: Column, kind: Kind, order: int) -> Column:
    """Matches from left to right as an array of (start, order, end, kind, value), in code points, end exclusive."""
    def located(found: Column) -> Column:
        before = F.transform(F.split(text, kind.pattern, -1), F.length)
        steps = F.transform(found, lambda m, i: F.get(before, i) + F.length(m))
        values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
        return _let(before, lambda gaps: _let(_sums_before(steps), lambda starts: F.transform(
            F.arrays_zip(found.alias("match"), values.alias("value"), starts.alias("start")),
            lambda m, i: _let(m["start"] + F.get(gaps, i), lambda start: F.struct(
                start.alias("start"), F.lit(order).alias("order"), (start + F.length(m["match"])).alias("end"),
                F.lit(kind.name).alias("kind"), m["value"].alias("value"))))))

    all_found = _let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), located)
    long_enough = F.filter(all_found, lambda m: F.length(m["value"]) >= kind.at_least)
    return F.when(text.rlike(kind.pattern), long_enough).otherwise(F.array().cast(MATCHES))


def _all_matches(text: Column, kinds: tuple[Kind, ...], first: int) -> Column:
    return F.array_sort(F.concat(*[matches(text, kind, first + i) for i, kind in enumerate(kinds)]))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ownership(found: DataFrame) -> DataFrame:
    """(hash, owners, repositories) of every value in ``found``, over the whole corpus."""
    held = found.select("owner", "repository", F.explode(F.concat("certain", "possible")).alias("span"))
    return (held.groupBy(F.col("span.hash").alias("hash"))
            .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")))


def scan(docs: DataFrame, owner: str, repository: str | None = None, certain: tuple[Kind, ...] = CERTAIN,
         possible: tuple[Kind, ...] = POSSIBLE, most_owners: int = MOST_OWNERS) -> DataFrame:
    """(doc_id, certain, spans): the certain matches of each document, and all that is reported.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``owner``;
    ``repository`` names one for the place a text comes from.  Without it, equal
    texts count as one place.  Each span is (start, order, end, kind, hash, live),
    sorted; ``live`` tells whether at most ``most_owners`` owners hold its value.
    A possible match that overlaps a certain one is left out.

    Null texts count as empty, null owners as one owner.  Repeated rows give
    repeated rows; an empty table gives an empty one; other columns don't matter.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def hashed(spans: Column) -> Column:
        return F.transform(spans, lambda s: s.dropFields("value").withField("hash", F.sha2(s["value"], 256)))

    digest = F.sha2(text, 256)
    rows = docs.select(
        "doc_id", digest.alias("digest"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        (F.coalesce(F.col(repository).cast("string"), F.lit("")) if repository else digest).alias("repository"),
        hashed(_all_matches(text, certain, 0)).alias("certain"),
        hashed(_all_matches(text, possible, len(certain))).alias("possible"))
    clear = F.filter("possible", lambda p: ~F.exists(
        "certain", lambda c: (c["start"] < p["end"]) & (p["start"] < c["end"])))
    found = written(rows.withColumn("possible", clear), "secret-candidates")

    key = ["doc_id", "digest"]
    any_span = F.size("certain") + F.size("possible") > 0
    spans = (found.where(any_span).dropDuplicates(key)
             .select(*key, F.explode(F.concat("certain", "possible")).alias("span")))
    holders = ownership(found)
    judged = (spans.join(holders, spans["span.hash"] == holders["hash"])
              .withColumn("live", F.col("owners") <= most_owners)
              .where(F.col("live") | (F.col("span.order") < len(certain)))
              .groupBy(*key).agg(F.array_sort(F.collect_list(F.col("span").withField("live", F.col("live"))))
                                 .alias("spans")))
    with_spans = found.where(any_span).alias("f").join(
        judged.alias("j"), F.col("f.doc_id").eqNullSafe(F.col("j.doc_id")) & (F.col("f.digest") == F.col("j.digest")),
        "left").select("f.doc_id", "f.certain", F.coalesce("j.spans", F.array().cast(judged.schema["spans"].dataType))
                       .alias("spans"))
    without = found.where(~any_span).select(
        "doc_id", "certain", F.array().cast(judged.schema["spans"].dataType).alias("spans"))
    return with_spans.unionByName(without)
