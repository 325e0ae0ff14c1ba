"""Scoring streaks against a brute-force longest run over random multi-season careers."""

from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.operators.seasons import scoring_streaks

careers = st.lists(  # per player: seasons, each a list of per-game points (None = no points)
    st.lists(st.lists(st.one_of(st.none(), st.integers(0, 40)), min_size=1, max_size=6), min_size=1, max_size=5),
    min_size=1, max_size=4)


def brute(seasons):
    best = run = 0
    for games in seasons:
        for pts in games:
            run = run + 1 if pts is not None and pts >= 20 else 0
            best = max(best, run)
    return best


@settings(max_examples=25, deadline=None)
@given(careers)
def test_streaks_match_brute_force(spark, players):
    rows = []
    for pid, seasons in enumerate(players, start=1):
        for s, games in enumerate(seasons):
            for g, pts in enumerate(games):
                rows.append((pid, 2000 + s, f"{g:04d}", pts))
    df = spark.createDataFrame(rows, "player_id int, season int, game_id string, pts int")
    got = {r.player_id: (r.games, r.longest) for r in scoring_streaks(df).collect()}
    want = {pid: (sum(len(g) for g in seasons), brute(seasons)) for pid, seasons in enumerate(players, start=1)}
    assert got == want
