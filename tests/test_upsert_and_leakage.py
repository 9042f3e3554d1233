"""Keyed upsert laws, and the point-in-time property of the team and pitcher features."""

import os

import pytest
from pyspark.sql import functions as F
from matchcast.plans import frames, staging, team_games
from matchcast.plans.features import FeatureTables
from matchcast.sources import tables


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def games(spark, data_root):
    stored = tables.schedule_endpoint(spark, os.path.join(data_root, "sf0.001"))
    return staging.typed_games(stored).persist()


def _flip_one_result(games):
    """Copy of ``games`` with the result of one mid-table final game reversed."""
    finals = games.where((F.col("game_status") == "F") & F.col("home_win").isNotNull()).orderBy("gamedt", "gamepk")
    pick = finals.collect()[finals.count() // 2]
    flipped = games.withColumns({
        "home_win": F.when(F.col("gamepk") == pick["gamepk"], 1 - F.col("home_win")).otherwise(F.col("home_win")),
        "home_score": F.when(F.col("gamepk") == pick["gamepk"], F.col("away_score")).otherwise(F.col("home_score")),
        "away_score": F.when(F.col("gamepk") == pick["gamepk"], F.col("home_score")).otherwise(F.col("away_score")),
    })
    return pick, flipped


def _up_to(df, pick):
    at = F.lit(pick["gamedt"])
    return df.where((F.col("gamedt") < at) | ((F.col("gamedt") == at) & (F.col("gamepk") <= pick["gamepk"])))


def test_changing_a_result_leaves_earlier_team_features_unchanged(spark, games):
    pick, flipped = _flip_one_result(games)
    before = _up_to(team_games.team_game_features(games), pick)
    after = _up_to(team_games.team_game_features(flipped), pick)
    cols = [c for c in before.columns if c not in ("team_win", "team_score", "opponent_score")]
    assert before.count() > 0
    assert before.select(*cols).exceptAll(after.select(*cols)).count() == 0
    assert after.select(*cols).exceptAll(before.select(*cols)).count() == 0
    later = team_games.team_game_features(flipped).exceptAll(team_games.team_game_features(games))
    assert later.count() > 0  # the change does reach later games


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prior_totals_equal_brute_force(spark, seed):
    import random

    from matchcast.operators.running import prior_totals

    rng = random.Random(seed)
    # Made-up rows: NULL keys form their own group, order values repeat
    # (ties), measures are sometimes NULL, and a key spans several chunks.
    rows = [
        (rng.choice([None, 1, 2, 3]), rng.randint(0, 12), rng.randint(0, 3), rng.choice([None, 0, 1, 5, 7]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k int, t int, u int, m int").repartition(5)
    got = prior_totals(
        df, keys=("k",), order=("t", "u"), chunk=(F.col("t") / 4).cast("int"),
        measures={"total": F.col("m").cast("long")}, row_count="n",
    ).collect()

    def expected(k, t, u):
        earlier = [r for r in rows if r[0] == k and (r[1], r[2]) < (t, u)]
        values = [r[3] for r in earlier if r[3] is not None]
        return len(earlier), (sum(values) if values else None)

    assert len(got) == len(rows)
    for r in got:
        assert (r["n"], r["total"]) == expected(r["k"], r["t"], r["u"]), r


@pytest.mark.parametrize("crowded_rows", [0, 60, 10_000])
@pytest.mark.parametrize("dedupe", [True, False])
def test_totals_of_crowded_and_ordinary_keys_equal_brute_force(spark, monkeypatch, crowded_rows, dedupe):
    import random

    from matchcast.operators import running

    monkeypatch.setattr(running, "CROWDED_ROWS", crowded_rows)
    rng = random.Random(7)
    # Made-up rows: half of them have no key, and the season is sometimes missing.
    rows = [
        (rng.choice([None, None, 1, 2]), rng.choice([None, 1, 2]), rng.choice([None, *range(9)]), rng.choice([None, 1, 5]))
        for _ in range(200)
    ]
    got = running.prior_totals(
        spark.createDataFrame(rows, "k int, season int, t int, m int"), keys=("k",), order=("t",), chunk=F.floor(F.col("t") / 3),
        measures={"total": F.col("m")}, restarting={"season": {"season_total": F.col("m")}}, row_count="n", dedupe=dedupe,
    ).collect()

    def total(earlier):
        values = [r[3] for r in earlier if r[3] is not None]
        return sum(values) if values else None

    def at(t):
        return -1 if t is None else t

    kept = list(set(rows)) if dedupe else rows
    expected = []
    for k, season, t, m in kept:
        earlier = [r for r in kept if r[0] == k and at(r[2]) < at(t)]
        expected.append((k, season, t, m, total(earlier), total(r for r in earlier if r[1] == season), len(earlier)))
    found = [(r["k"], r["season"], r["t"], r["m"], r["total"], r["season_total"], r["n"]) for r in got]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_horizon_features_from_needed_history_equal_the_full_build(spark, small_dir):
    ft = FeatureTables.from_folder(spark, small_dir)
    full = frames.forecast_horizon(ft.prediction_frame(), ft.as_of)
    assert sorted(map(repr, ft.horizon_frame().collect())) == sorted(map(repr, full.collect()))


def test_prediction_frame_from_needed_history_equals_the_full_build(spark, small_dir):
    ft = FeatureTables.from_folder(spark, small_dir)
    full = frames.prediction_frame(ft.matchups(), ft.as_of)
    found = ft.prediction_frame()
    assert _sorted(found) == _sorted(full)
    # Only the history of the teams and starters at hand takes part.
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
