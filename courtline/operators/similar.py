"""The seasons of other players that are most like a player's own."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATES = ["pts", "reb", "ast", "stl", "blk", "to", "fg3m"]
# Profiles kept by every task, for searches from cells with few others.
SAMPLE_ROWS = 2048
# Cells of a small table; a larger one has a cell for every so many profiles.
CENTRES = 128
BLOCK_ROWS = 1024
# Profiles compared at a time.
SEARCHED_AT_ONCE = 256
# Groups in which the searches of a cell arrive.
PARTS = 8
# Distances are rounded, so bounds are taken a little wider.
SLACK = 1e-6


def profiles(lines: DataFrame, least_minutes: int = 1) -> DataFrame:
    """(player_id, season, rates): stats per minute of everyone with enough minutes, each standardised over all rows.

    A stat that is the same everywhere becomes 0.  Lines without a player or season count for nobody.
    """
    sums = (lines.where("min > 0 and player_id is not null and season is not null").groupBy("player_id", "season")
            .agg(F.sum("min").alias("min"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in RATES])
            .where(F.col("min") >= least_minutes))
    rates = sums.select("player_id", "season", *[(F.col(c) / F.col("min")).alias(c) for c in RATES])
    level = rates.agg(*[F.avg(c).alias(c) for c in RATES], *[F.stddev_pop(c).alias(f"{c}_spread") for c in RATES]).first()
    return rates.select("player_id", "season", F.array(*[
        (F.col(c) - level[c]) / level[f"{c}_spread"] if level[f"{c}_spread"] else F.lit(0.0) for c in RATES]).alias("rates"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        squares += (x[:, None] - y) ** 2
    return np.sqrt(squares)


def _cells(centres: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds to each profile its nearest centre."""
    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SEARCHED_AT_ONCE):
                rows = batch.iloc[start:start + SEARCHED_AT_ONCE]
                yield rows.assign(cell=_distances(np.stack(rows["rates"]), centres).argmin(axis=1))

    return assigned


def _reach(rates: np.ndarray, players: np.ndarray, known: np.ndarray, owners: np.ndarray, k: int) -> np.ndarray:
    """How far the ``k``-th nearest of some known profiles of other players is from each profile."""
    if k > len(owners):
        return np.full(len(rates), np.inf)
    away = np.where(players[:, None] == owners, np.inf, _distances(rates, known))
    return np.partition(away, k - 1, axis=1)[:, k - 1] + SLACK


def _searches(sample: pd.DataFrame, centres: np.ndarray, cells: pd.DataFrame, k: int):
    """Sends profiles to every cell that may hold one of their ``k`` nearest.

    The ``k``-th nearest of a profile's own cell is at least as far away as the one
    looked for.  Where the cell has too few, the sample tells.
    """
    known, owners = np.stack(sample["rates"]), sample["player_id"].to_numpy()
    numbers, bounds = cells["cell"].to_numpy(), cells.drop(columns="cell").to_numpy()
    least, most, middles = bounds[:, :len(RATES)], bounds[:, len(RATES):], centres[numbers]

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            gap = _distances(centres[[row.cell]], middles)[0]
            wanted, block = row.wanted.reshape(-1, len(RATES)), row.rates.reshape(-1, len(RATES))
            found = []
            for start in range(0, len(wanted), SEARCHED_AT_ONCE):
                rates, players = wanted[start:start + SEARCHED_AT_ONCE], row.players[start:start + SEARCHED_AT_ONCE]
                reach = _reach(rates, players, block, row.other_players, k)
                few = np.isinf(reach)
                if few.any():
                    reach[few] = _reach(rates[few], players[few], known, owners, k)
                # A cell lies on its side of the middle between its centre and any other, and within its bounds.
                side = _distances(rates, middles) ** 2 - _distances(rates, centres[[row.cell]]) ** 2
                at, cell = np.nonzero(side <= 2 * (gap + SLACK) * (reach[:, None] + SLACK))
                outside = np.maximum(0, np.maximum(least[cell] - rates[at], rates[at] - most[cell]))
                near = (outside ** 2).sum(axis=1) <= reach[at] ** 2
                found.append((at[near] + start, cell[near], reach[at[near]]))
            at, cell, reach = map(np.concatenate, zip(*found))
            order = np.argsort(cell, kind="stable")
            cell, starts = np.unique(cell[order], return_index=True)
            parts = np.split(order, starts[1:])
            # Copies of a profile beyond the first ones are searched for apart, so that no cell gets them all at once.
            yield pd.DataFrame({
                "cell": numbers[cell], "part": row.cell % PARTS if row.part == 0 else PARTS + row.part,
                "players": [row.players[at[p]] for p in parts], "seasons": [row.seasons[at[p]] for p in parts],
                "wanted": [wanted[at[p]].ravel() for p in parts], "reach": [reach[p] for p in parts]})

    return sent


def _found(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``k`` nearest of a cell, as far as they are within reach, for each profile sent to it."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            wanted, rates = row.wanted.reshape(-1, len(RATES)), row.rates.reshape(-1, len(RATES))
            lengths = (rates ** 2).sum(axis=1)
            for start in range(0, len(wanted), SEARCHED_AT_ONCE):
                own, reach = wanted[start:start + SEARCHED_AT_ONCE], row.reach[start:start + SEARCHED_AT_ONCE]
                own_lengths = (own ** 2).sum(axis=1)
                # The product is quick but rounds; it only picks the pairs whose distance is then taken.
                rounding = 1e-12 * (own_lengths + lengths.max())
                at, to = np.nonzero(lengths - 2 * own @ rates.T <= (reach ** 2 + rounding - own_lengths)[:, None])
                away = np.sqrt(((own[at] - rates[to]) ** 2).sum(axis=1))
                kept = (away <= reach[at]) & (row.players[at + start] != row.other_players[to])
                at, to, away = at[kept], to[kept], away[kept]
                # Cells are in order of player and season, which decides among equals.
                order = np.lexsort((to, away, at))
                order = order[np.arange(len(at)) - np.searchsorted(at, at) < k]
                at, to = at[order] + start, to[order]
                yield pd.DataFrame({
                    "player_id": row.players[at], "season": row.seasons[at], "other_player_id": row.other_players[to],
                    "other_season": row.other_seasons[to], "distance": away[order]})

    return compared


def similar_players(found: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest profiles of other players for every row of ``profiles``, by Euclidean distance.

    ``found`` is read several times, so it should be a stored table.  Profiles are
    dealt to cells around sampled centres, more of them in a larger table.  The
    profiles of its own cell bound how far a search must go, and it reads only
    cells that can hold a nearer one: the result is exact.  Of many equal profiles
    only the first can be among anyone's nearest; the others search but are not
    searched.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    names = "player_id int, season int, rank int, other_player_id int, other_season int, distance double"
    count = max(CENTRES, found.count() // BLOCK_ROWS)
    sample = found.orderBy(F.xxhash64("player_id", "season")).limit(max(SAMPLE_ROWS, count)).toPandas()
    if sample.empty:
        return found.sparkSession.createDataFrame([], names)
    centres = np.unique(np.stack(sample["rates"][:count]), axis=0)
    alike = Window.partitionBy("rates").orderBy("player_id", "season")
    dealt = (found.withColumns({
        "player": F.dense_rank().over(Window.partitionBy("rates").orderBy("player_id")),
        "nth": F.row_number().over(Window.partitionBy("rates", "player_id").orderBy("season")),
        "part": F.floor((F.row_number().over(alike) - 1) / BLOCK_ROWS).cast("int")})
        .select("player_id", "season", "rates", "part", ((F.col("player") <= k + 1) & (F.col("nth") <= k)).alias("searched"))
        .mapInPandas(_cells(centres), "player_id int, season int, rates array<double>, part int, searched boolean, cell int"))
    searched = dealt.where("searched")
    cells = searched.groupBy("cell").agg(*[of(F.col("rates")[i]).alias(f"{name}_{i}") for name, of in (("least", F.min), ("most", F.max))
                                           for i in range(len(RATES))]).toPandas()
    row = F.struct("player_id", "season", "rates")
    blocks = (searched.groupBy("cell").agg(F.sort_array(F.collect_list(row)).alias("p"))
              .select("cell", F.col("p.player_id").alias("other_players"), F.col("p.season").alias("other_seasons"),
                      F.flatten("p.rates").alias("rates")))
    searching = (dealt.groupBy("cell", "part").agg(F.collect_list(row).alias("p"))
                 .select("cell", "part", F.col("p.player_id").alias("players"), F.col("p.season").alias("seasons"),
                         F.flatten("p.rates").alias("wanted")))
    lists = ["players", "seasons", "wanted", "reach"]
    searches = (searching.join(blocks, "cell").mapInPandas(
        _searches(sample[:SAMPLE_ROWS], centres, cells, k),
        "cell int, part int, players array<int>, seasons array<int>, wanted array<double>, reach array<double>")
        .groupBy("cell", "part").agg(F.collect_list(F.struct(*lists)).alias("s"))
        .select("cell", *[F.flatten(f"s.{c}").alias(c) for c in lists]))
    near = searches.join(blocks, "cell").mapInPandas(
        _found(k), "player_id int, season int, other_player_id int, other_season int, distance double")
    order = Window.partitionBy("player_id", "season").orderBy("distance", "other_player_id", "other_season")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("player_id", "season", "rank", "other_player_id", "other_season", "distance"))
