"""Team-level features for tournament games.

The games table has one row per game with a winner and a loser, so it contains no negative examples. Each game is
unpivoted into a ``'win'`` and a ``'loss'`` row, both with team and opponent columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from sightline.operators.joins import lookup_join
from sightline.sources.tables import read_table

FIRST_SEASON_WITH_STATISTICS = 2014
TEAM_COLUMNS = ["seed", "market", "name", "alias", "school_ncaa"]

# Maps each season statistic to the name of its difference column (opponent minus team).
DIFFERENCES = {
    "pace_rank": "pace_rank_diff",
    "poss_40min": "pace_stat_diff",
    "pace_rating": "pace_rating_diff",
    "efficiency_rank": "eff_rank_diff",
    "pts_100poss": "eff_stat_diff",
    "efficiency_rating": "eff_rating_diff",
}
OWN_STATISTICS = list(DIFFERENCES)
OPPONENT_STATISTICS = [f"opp_{name}" for name in OWN_STATISTICS]


def mirror_games(
    games: DataFrame, shared_cols: Sequence[str], team_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each game into two rows in one scan. ``team_cols`` must exist as ``win_<name>`` and ``lose_<name>``."""

    def build_team_struct(label: str, team_prefix: str, opponent_prefix: str) -> Column:
        return struct(
            lit(label).alias("label"),
            *shared_cols,
            *(col(f"{team_prefix}_{name}").alias(name) for name in team_cols),
            *(
                col(f"{opponent_prefix}_{name}").alias(f"opponent_{name}")
                for name in team_cols
            ),
        )

    return games.select(
        "game_id",
        inline(
            array(
                build_team_struct("win", "win", "lose"),
                build_team_struct("loss", "lose", "win"),
            )
        ),
    )


def seed_outcomes(games: DataFrame) -> DataFrame:
    """Return a win and a loss row per game, with the season and both teams' seed and school."""
    return mirror_games(games, ["season"], ["seed", "school_ncaa"])


def with_statistics(outcomes: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Add both teams' season statistics (null if missing) and their differences (opponent minus team)."""

    def join_team_statistics(
        df: DataFrame, school_col: str, renames: Mapping[str, str]
    ) -> DataFrame:
        statistics = team_seasons.withColumnsRenamed({"team": school_col, **renames})
        return lookup_join(df, statistics, ["season", school_col], skewed_like=outcomes)

    opponent_renames = dict(zip(OWN_STATISTICS, OPPONENT_STATISTICS, strict=True))
    joined = join_team_statistics(
        join_team_statistics(outcomes, "school_ncaa", {}),
        "opponent_school_ncaa",
        opponent_renames,
    )
    return joined.select(
        "game_id",
        "label",
        "season",
        "seed",
        "school_ncaa",
        *OWN_STATISTICS,
        "opponent_seed",
        "opponent_school_ncaa",
        *OPPONENT_STATISTICS,
        *(
            (col(opponent_renames[name]) - col(name)).alias(diff_col)
            for name, diff_col in DIFFERENCES.items()
        ),
    )


def games_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tournament games per season."""
    games = read_table(spark, data_dir, "tournament_games")
    return games.groupBy("season").agg(count("*").alias("games_per_tournament"))


def mirror_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a win and a loss row per game, with all game and team columns."""
    shared_cols = ["season", "round", "days_from_epoch", "game_date", "game_day"]
    return mirror_games(
        read_table(spark, data_dir, "tournament_games"), shared_cols, TEAM_COLUMNS
    )


def matchup_features(
    spark: SparkSession, data_dir: str, extra_results: DataFrame | None = None
) -> DataFrame:
    """Build one row per team and game with both teams' statistics, for the seasons that have statistics.

    ``extra_results`` holds additional games that are already unpivoted, such as those of a season in progress.
    """
    games = read_table(spark, data_dir, "tournament_games")
    outcomes = seed_outcomes(
        games.filter(col("season") >= FIRST_SEASON_WITH_STATISTICS)
    )
    if extra_results is not None:
        outcomes = outcomes.unionByName(extra_results, allowMissingColumns=True)
    return with_statistics(outcomes, read_table(spark, data_dir, "team_seasons"))
