WITH takers AS (
    SELECT playerid, firstname || ' ' || lastname AS player_name, count(*) AS attempts,
           count(*) FILTER (list_contains([tag.id FOR tag IN tags], 101)) AS goals
    FROM soccer_events LEFT JOIN soccer_players ON playerid = wyid
    WHERE eventname = 'Free Kick' AND subeventname = 'Penalty'
    GROUP BY 1, 2
)
SELECT *, goals / attempts AS success_rate,
       row_number() OVER (ORDER BY goals / attempts DESC, attempts DESC, playerid)::INT AS rank
FROM takers
WHERE attempts >= 5
