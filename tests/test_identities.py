"""Identity resolution on made-up spellings: blanks, accents, suffixes and namesakes."""

from pyspark.sql import functions as F

from courtline.operators.identities import name_key, resolve_identities, spellings


def test_spellings_group_by_id_and_namesakes_stay_apart(spark):
    # Made-up players: id 1 under three spellings, ids 2 and 3 share a name, one line lacks an id.
    rows = [(1, "Jéren Ćirick"), (1, " Jeren  Cirick "), (1, "Jeren Cirick Jr."),
            (2, "Bo Lane"), (3, "Bo Lane"), (None, "jeren cirick"), (None, "Bo Lane"), (4, None)]
    df = spark.createDataFrame(rows, "player_id int, player_name string")
    out = {(r.player_id, r.spelling): r for r in resolve_identities(spellings(df, "t")).collect()}
    assert {r.name_key for k, r in out.items() if k[0] == 1} == {"jeren cirick"}
    assert out[(1, " Jeren  Cirick ")].canonical_name in {"Jéren Ćirick", "Jeren  Cirick", "Jeren Cirick Jr."}
    assert out[(2, "Bo Lane")].namesake and out[(3, "Bo Lane")].namesake
    assert out[(None, "jeren cirick")].person_id == 1 and out[(None, "jeren cirick")].resolved_by == "name"
    assert out[(None, "Bo Lane")].person_id is None and out[(None, "Bo Lane")].resolved_by is None
    assert out[(4, None)].person_id == 4 and out[(4, None)].name_key is None


def test_initials_and_apostrophes_do_not_part_names(spark):
    pairs = [("J.R. Oak", "JR Oak"), ("O'Dar", "ODar"), ("Bjørn Ek", "Bjorn Ek"), ("Al-Ro Day", "Al Ro Day")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    assert rows.where(name_key(F.col("a")) == name_key(F.col("b"))).count() == len(pairs)
