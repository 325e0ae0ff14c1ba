"""Lenient casts from feed text to typed values.

The feed writes counts as integers, as floats (``12.0``) or as quoted text,
and sometimes as junk (``Undrafted``, ``-``).  These casts never raise, in
ANSI mode or not: anything they cannot read becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction such as ".5".
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_EXPONENT_TEXT = _NUMBER_TEXT[:-1] + r"([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Integer part of numeric text, cut toward zero; other text and 32-bit overflow give null.

    ``"12.0"`` gives 12, ``"-3.9"`` gives -3, ``".5"`` gives 0 and ``" 7 "`` gives 7.
    """
    return int_from_trimmed(F.trim(_col(c).cast("string")))


def int_from_trimmed(text: Column) -> Column:
    """The lenient integer rule on text that is already trimmed."""
    # One pattern test validates the text; the integer part is then a plain split.
    # Valid text whose integer part does not parse is either a bare sign or
    # nothing (".5", "-.5": zero) or too large for 32 bits (null).  This form
    # keeps the generated code small, so wide projections stay JIT-compiled.
    whole = F.substring_index(text, ".", 1)
    value = F.coalesce(whole.try_cast("int"), F.when(F.length(whole) <= 1, F.lit(0)))
    return F.when(text.rlike(_NUMBER_TEXT), value)


def int_from_number(text: Column) -> Column:
    """The same for trimmed text of JSON numbers, which may have an exponent (``1E3``)."""
    return F.when(text.rlike(_EXPONENT_TEXT), text.try_cast("double").try_cast("int"))


def lenient_decimal(c, precision: int = 10, scale: int = 5) -> Column:
    """Number or numeric text (exponents allowed) rounded half up; junk and overflow give null."""
    return F.trim(_col(c).cast("string")).try_cast(f"decimal({precision},{scale})")


def lenient_boolean(c) -> Column:
    """``true`` or ``false`` in any case with surrounding blanks; anything else gives null."""
    text = F.lower(F.trim(_col(c)))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def minutes_played(c) -> Column:
    """Whole minutes as text: the leading signed integer of ``MM:SS`` style text, else null.

    ``"34:59"`` and ``"34.000000:12"`` give ``"34"``; ``"DNP"`` and empty text give null.
    """
    lead = F.regexp_extract(_col(c), r"^([+-]?[0-9]+)", 1)
    return F.when(lead != "", lead.try_cast("int").cast("string"))


def null_if_empty(c) -> Column:
    """Text as given, with empty text read as missing."""
    col = _col(c)
    return F.when(col != "", col)


def round_stat(c, places: int = 2) -> Column:
    """Round half up to a fixed number of places."""
    return F.round(_col(c), places)


def select_typed(df: DataFrame, columns, exponents: bool = False) -> DataFrame:
    """Select ``(name, kind, source)`` columns, reading ``kind == "int"`` sources leniently.

    With ``exponents`` they may be JSON numbers such as ``1E3``.

    The integer sources are trimmed in one projection and parsed in a second.
    The parse refers to each trimmed value twice, so Spark keeps the two
    projections apart and compiles each into its own method; one wide
    projection would produce generated code too large for the JIT compiler.
    """
    first = [(F.trim(src.cast("string")) if kind == "int" else src).alias(name) for name, kind, src in columns]
    staged = df.select(*first)
    whole = int_from_number if exponents else int_from_trimmed
    return staged.select(*[(whole(F.col(name)) if kind == "int" else F.col(name)).alias(name)
                           for name, kind, _ in columns])
