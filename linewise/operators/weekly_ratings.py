"""Team strengths that drift from week to week, fitted to win probabilities.

In week w a home win has the probability ``1 / (1 + exp(-(h + home rating - away rating)))``.
The home edge h and the ratings minimise the summed cross-entropy against the given
probabilities, plus ``penalty`` times the squared ratings, plus ``drift`` times the squared
changes of each team's rating between consecutive weeks.

The loss needs only the count and the summed probability of each week and pair of teams.
Spark reduces all games to those, and every fit (one league, up to one week) is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 0.01
DRIFT = 1.0


def _solve_weeks(blocks: np.ndarray, link: float, right: np.ndarray) -> np.ndarray:
    """Solve a system in which each week has its block and is tied to the next by ``link`` times
    the identity. Work and memory grow with the number of weeks, not its square."""
    inverses, carried = np.empty_like(blocks), right.copy()
    for w, block in enumerate(blocks):
        if w:
            block = block - link**2 * inverses[w - 1]
            carried[w] -= link * inverses[w - 1] @ carried[w - 1]
        inverses[w] = np.linalg.inv(block)
    solved = np.empty_like(right)
    for w in reversed(range(len(blocks))):
        later = link * solved[w + 1] if w + 1 < len(blocks) else 0.0
        solved[w] = inverses[w] @ (carried[w] - later)
    return solved


def fit_weeks(
    week: np.ndarray, home: np.ndarray, away: np.ndarray, n: np.ndarray, s: np.ndarray, drift: float, penalty: float
) -> tuple[float, np.ndarray]:
    """Home edge and ratings (weeks x teams) by Newton steps, halved while they overshoot.

    ``week``, ``home`` and ``away`` count from 0; ``n`` games have the summed probability ``s``."""
    shape = (week.max() + 1, max(home.max(), away.max()) + 1)

    def loss(edge: float, ratings: np.ndarray) -> float:
        x = edge + ratings[week, home] - ratings[week, away]
        entropy = n * np.logaddexp(0, x) - s * x
        return entropy.sum() + penalty * (ratings**2).sum() + drift * (np.diff(ratings, axis=0) ** 2).sum()

    edge, ratings = 0.0, np.zeros(shape)
    ties = np.zeros(shape[0])  # how many neighbouring weeks each week has
    ties[1:] += 1
    ties[:-1] += 1
    for _ in range(100):
        p = 1 / (1 + np.exp(-(edge + ratings[week, home] - ratings[week, away])))
        off, curve = n * p - s, n * p * (1 - p)
        slope = 2 * penalty * ratings
        changes = 2 * drift * np.diff(ratings, axis=0)
        slope[1:] += changes
        slope[:-1] -= changes
        mixed = np.zeros(shape)
        blocks = np.eye(shape[1]) * (2 * penalty + 2 * drift * ties)[:, None, None]
        for team, sign in ((home, 1), (away, -1)):
            np.add.at(slope, (week, team), sign * off)
            np.add.at(mixed, (week, team), sign * curve)
            for other, other_sign in ((home, 1), (away, -1)):
                np.add.at(blocks, (week, team, other), sign * other_sign * curve)
        both = _solve_weeks(blocks, -2 * drift, np.stack([slope, mixed], axis=2))
        edge_step = (off.sum() - (mixed * both[..., 0]).sum()) / (curve.sum() - (mixed * both[..., 1]).sum())
        step = both[..., 0] - edge_step * both[..., 1]
        size, before = 1.0, loss(edge, ratings)
        while size > 1e-6 and loss(edge - size * edge_step, ratings - size * step) > before + 1e-9:
            size /= 2
        edge, ratings = edge - size * edge_step, ratings - size * step
        if max(abs(edge_step), np.abs(step).max()) < 1e-9:
            break
    return float(edge), ratings


def weekly_ratings(
    games: DataFrame, keys: list[str], last_only: bool = False, drift: float = DRIFT, penalty: float = PENALTY
) -> DataFrame:
    """Per value of ``keys``, team and week: ``rating`` and the fit's ``home_edge``.

    ``games`` has ``keys``, week (a Monday), home, away and p. Weeks run without gaps from the
    first with a game to the last; ``last_only`` keeps the last.
    """
    pairs = games.groupBy(*keys, "week", "home", "away").agg(F.count("p").alias("n"), F.sum("p").alias("s"))
    own = ", ".join(f"`{k}` {games.schema[k].dataType.simpleString()}" for k in keys)

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        # The order of rows changes sums in their last digits; sorting keeps repeated runs alike.
        group = group.sort_values(["week", "home", "away"])
        monday = pd.to_datetime(group["week"])
        week = ((monday - monday.min()).dt.days // 7).to_numpy()
        teams = np.unique(np.concatenate([group["home"], group["away"]]).astype(str))
        home, away = (np.searchsorted(teams, group[side].to_numpy(dtype=str)) for side in ("home", "away"))
        edge, ratings = fit_weeks(
            week, home, away, group["n"].to_numpy(float), group["s"].to_numpy(float), drift, penalty
        )
        return pd.concat(_rows(monday.min(), teams, ratings, last_only)).assign(
            home_edge=edge, **{k: group[k].iloc[0] for k in keys}
        )[[*keys, "team", "week", "rating", "home_edge"]]

    return pairs.groupBy(*keys).applyInPandas(fitted, f"{own}, team string, week date, rating double, home_edge double")


def _rows(first: pd.Timestamp, teams: np.ndarray, ratings: np.ndarray, last_only: bool) -> Iterator[pd.DataFrame]:
    for w in range(len(ratings) - 1 if last_only else 0, len(ratings)):
        monday = (first + pd.Timedelta(weeks=w)).date()
        yield pd.DataFrame({"team": teams, "week": monday, "rating": ratings[w]})
