WITH sides AS (
    SELECT game_id, season, unnest(['win', 'loss']) AS label,
           unnest([win_seed, lose_seed]) AS seed, unnest([lose_seed, win_seed]) AS opponent_seed,
           unnest([win_school_ncaa, lose_school_ncaa]) AS school_ncaa,
           unnest([lose_school_ncaa, win_school_ncaa]) AS opponent_school_ncaa
    FROM tournament_games
    WHERE season >= 2014
)
SELECT game_id, label, s.season, seed, school_ncaa, own.* EXCLUDE (team, season),
       opponent_seed, opponent_school_ncaa, COLUMNS(other.* EXCLUDE (team, season)) AS "opp_\0",
       other.pace_rank - own.pace_rank AS pace_rank_diff,
       other.poss_40min - own.poss_40min AS pace_stat_diff,
       other.pace_rating - own.pace_rating AS pace_rating_diff,
       other.efficiency_rank - own.efficiency_rank AS eff_rank_diff,
       other.pts_100poss - own.pts_100poss AS eff_stat_diff,
       other.efficiency_rating - own.efficiency_rating AS eff_rating_diff
FROM sides s
LEFT JOIN team_seasons own ON own.team = school_ncaa AND own.season = s.season
LEFT JOIN team_seasons other ON other.team = opponent_school_ncaa AND other.season = s.season
