WITH games AS (
    SELECT *, [win_seed, win_market, win_name, win_alias, win_school_ncaa] AS winner,
           [lose_seed, lose_market, lose_name, lose_alias, lose_school_ncaa] AS loser
    FROM tournament_games
), sides AS (
    SELECT *, unnest(['win', 'loss']) AS label, unnest([winner, loser]) AS own, unnest([loser, winner]) AS other
    FROM games
)
SELECT game_id, label, season, round, days_from_epoch, game_date, game_day,
       own[1] AS seed, own[2] AS market, own[3] AS name, own[4] AS alias, own[5] AS school_ncaa,
       other[1] AS opponent_seed, other[2] AS opponent_market, other[3] AS opponent_name,
       other[4] AS opponent_alias, other[5] AS opponent_school_ncaa
FROM sides
