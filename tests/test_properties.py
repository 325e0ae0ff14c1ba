"""Property tests: the lenient casts against plain Python rules, and JSON to Parquet
against JSON to CSV to Parquet."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.functions import lenient_decimal, lenient_int, minutes_played
from courtline.operators import games
from courtline.sources import read_box_csv, write_box_csv
from tests.rows import game_doc, game_files, player, ts


def int_rule(text):
    """The lenient integer rule written directly in Python."""
    if text is None:
        return None
    t = text.strip(" ")
    sign = ""
    if t[:1] in "+-" and t:
        sign, t = t[0], t[1:]
    whole, dot, frac = t.partition(".")
    if not (whole.isascii() and frac.isascii()):
        return None
    if (whole and not whole.isdigit()) or (frac and not frac.isdigit()) or "." in frac:
        return None
    if not whole and not frac:
        return None
    if not dot and not whole:
        return None
    v = int(sign + (whole or "0"))
    return v if -2**31 <= v < 2**31 else None


def decimal_rule(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("100000") else None


numeric_text = st.one_of(
    st.integers(-3_000_000_000, 3_000_000_000).map(str),
    st.tuples(st.integers(-10**6, 10**6), st.integers(0, 999)).map(lambda p: f"{p[0]}.{p[1]}"),
    st.sampled_from(["", " ", ".", "-", "+", ".5", "-.5", "5.", "1e3", "12.0.1", "DNP", " 12 ", "0x10", "+-1"]),
    st.text(alphabet="0123456789.+- eE", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(numeric_text, min_size=1, max_size=40))
def test_lenient_int_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [int_rule(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.decimals(allow_nan=False, allow_infinity=False, places=7,
                                      min_value=-200000, max_value=200000).map(str),
                          st.sampled_from(["9.6e-02", "1.0E-4", "x", "", "1e3", "-0.000005"])),
                min_size=1, max_size=30))
def test_lenient_decimal_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_decimal("v")).collect()]
    assert got == [decimal_rule(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9]{1,2}(:[0-9]{2}|\.000000:[0-9]{2})?\Z"),
                          st.sampled_from(["DNP", "", "12 ", "-3:00"])), min_size=1, max_size=20))
def test_minutes_match_rule(spark, values):
    def rule(v):
        if v is None:
            return None
        lead = ""
        for i, c in enumerate(v):
            if c.isdigit() or (i == 0 and c in "+-"):
                lead += c
            else:
                break
        return str(int(lead)) if lead.lstrip("+-") else None
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(minutes_played("v")).collect()] == [rule(v) for v in values]


def test_json_to_parquet_equals_json_to_csv_to_parquet(spark, scratch):
    # Made-up documents with awkward names and dirty counts.
    rows = [
        ("box_score/2000/2001/01/01/001-AAABBB.json", ts(2),
         game_doc([player(1, 'Cy, "Jr."', pts="12.0"), player(2, " Lead Blank", reb=None, team="BBB")])),
        ("box_score/2001/2002/01/01/002-AAABBB.json", ts(2),
         game_doc([player(3, "O'Neal\nSecond line", minutes="DNP", pts=None)])),
    ]
    lines, _ = games.box_scores(game_files(spark, rows))
    write_box_csv(lines, f"{scratch}/csv")
    back = read_box_csv(spark, f"{scratch}/csv")
    cols = lines.columns
    # The CSV route reads empty text back as null; nothing else may change.
    direct = lines.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string"
                            else F.col(c) for c, t in lines.dtypes])
    key = lambda r: repr(tuple(r))
    assert sorted(back.select(*cols).collect(), key=key) == sorted(direct.select(*cols).collect(), key=key)
