SELECT season, count(*) AS games_per_tournament FROM tournament_games GROUP BY ALL
