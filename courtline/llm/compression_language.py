"""Language of documents by compression.

Each language has a Zstandard dictionary of plain text in that language.  A
text shrinks most with the dictionary whose words it shares, so the smallest
result names the language.  Texts are compressed in blocks: each block starts
from the dictionary alone, so a long text cannot become its own dictionary and
every part of it counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVEL = 6
BLOCK = 1024
# ASCII characters other than letters say nothing about the language.
ONLY_LETTERS = {c: " " for c in range(128) if not chr(c).isalpha()}
BLANKS = re.compile(r" {2,}")


def plain(text: str) -> bytes:
    """Lower-case letters with single blanks between words."""
    return BLANKS.sub(" ", text.lower().translate(ONLY_LETTERS)).encode("utf-8", "surrogatepass")


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary text by language, at most ``dictionary_bytes`` each, and the factor for results of each."""

    dictionaries: dict[str, bytes]
    factors: dict[str, float]

    def compressors(self) -> dict[str, tuple[zstandard.ZstdCompressor, float]]:
        return {language: (_compressor(data), self.factors[language])
                for language, data in sorted(self.dictionaries.items())}


def _compressor(data: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)


def _compressed(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(len(compressor.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK))


def size_factors(dictionaries: dict[str, bytes]) -> dict[str, float]:
    """What makes results of dictionaries of unequal size comparable.

    The size of a dictionary changes the result even for text that shares no
    words with it.  Reversed text is such text: the largest dictionaries, whole
    and cut to the size in question, compress it to show the difference.  Sizes
    are rounded up to powers of two, so many small languages cost little.
    """
    largest = max(map(len, dictionaries.values()), default=0)
    whole = [d for d in dictionaries.values() if len(d) == largest]
    foreign = [d[-16 * BLOCK:].decode("utf-8", "ignore")[::-1].encode() for d in whole]

    def result(size: int) -> int:
        return sum(_compressed(text, _compressor(d[:size])) for d, text in zip(whole, foreign))

    sizes = {language: min(largest, 1 << (len(d) - 1).bit_length()) for language, d in dictionaries.items()}
    results = {size: result(size) for size in {largest, *sizes.values()}}
    return {language: results[largest] / results[size] for language, size in sizes.items()}


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
          dictionary_bytes: int = 96 << 10, sample_rows: int = 200, text_chars: int = 6 << 10) -> LanguageModel:
    """Build a dictionary for each language from a bounded sample of its documents.

    Per language the sample holds ``sample_rows`` distinct texts in the order of
    their hash, at most ``dictionary_bytes`` in all.  Of each text it takes
    ``text_chars`` characters from the first letter on, so one long text cannot
    fill a dictionary.  Rows without a letter or without language are left out.
    Each language keeps all of its dictionary, however little text the others
    have.  Every task holds all dictionaries, so languages should number in the
    hundreds at most.
    """
    part = F.substring(text_column, 1, text_chars)
    letter = r"\p{L}"
    # Most texts begin with letters; only the others are searched.
    text = F.when(part.rlike(rf"^\s*{letter}"), part).otherwise(
        F.regexp_extract(text_column, rf"(?s){letter}.{{0,{text_chars - 1}}}", 0))
    rows = (labelled.select(F.col(language_column).alias("lang"), text.alias("text"))
            .where(F.col("lang").isNotNull() & (F.col("text") != "")).withColumn("copy", F.xxhash64("text")))
    order = Window.partitionBy("lang").orderBy("copy")
    # Only hashes are compared and ranked; the chosen texts are fetched last.
    picked = (rows.select("lang", "copy").distinct()
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample_rows))
    sample = (rows.join(F.broadcast(picked), ["lang", "copy"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
              .toArrow().to_pylist())
    texts: dict[str, list[bytes]] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], r["rank"])):
        texts.setdefault(row["lang"], []).append(plain(row["text"]))
    dictionaries = {language: b" ".join(parts)[:dictionary_bytes] for language, parts in texts.items()}
    return LanguageModel(dictionaries, size_factors(dictionaries))


def identify(text: str | None, compressors: dict[str, tuple[zstandard.ZstdCompressor, float]]) -> tuple[str, float, float]:
    """(language, score, margin) of one text.

    ``margin`` is how much larger the second smallest result is, as a share of
    the smallest; ``score`` turns the sizes into a probability.
    """
    if not compressors or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    data = plain(text)
    sizes = np.array([_compressed(data, c) * factor for c, factor in compressors.values()])
    best = int(sizes.argmin())
    relative = sizes / sizes[best] - 1
    margin = float(np.partition(relative, 1)[1]) if len(sizes) > 1 else 1.0
    return list(compressors)[best], float(1 / np.exp(-25 * relative).sum()), margin


RESULT = "struct<lang string, score double, margin double, accepted boolean>"


def identified(text: Column, model: LanguageModel, least_margin: float = 0.002) -> Column:
    """``lang``, ``score`` (0 to 1), ``margin`` and ``accepted`` of each document.

    A document is rejected if it has no letter (``lang`` is then ``und``, also
    for null texts) or if its margin is below ``least_margin``.  On a tie the
    language that comes first in the alphabet is named.
    """
    def of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for texts in columns:
            rows = [identify(t.as_py(), compressors) for t in texts]
            language, score, margin = zip(*rows) if rows else ((), (), ())
            accepted = [name != UNKNOWN and m >= least_margin for name, m in zip(language, margin)]
            yield pa.StructArray.from_arrays(
                [pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(margin, pa.float64()),
                 pa.array(accepted, pa.bool_())], names=["lang", "score", "margin", "accepted"])

    of.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of, RESULT)(text)
