WITH shots AS (
    SELECT *, coalesce(list_contains([tag.id FOR tag IN tags], 101), false) AS is_goal,
           (100 - positions[1].x) * 109 / 100 AS dx, (45 - positions[1].y) * 54 / 100 AS dy
    FROM soccer_events
    WHERE eventname = 'Shot' OR (eventname = 'Free Kick' AND subeventname IN ('Free kick shot', 'Penalty'))
)
SELECT round(sqrt(dx * dx + dy * dy))::INT AS distance, count(*) AS shots,
       count(*) FILTER (is_goal) AS goals, avg(is_goal::INT) AS goal_rate
FROM shots
WHERE sqrt(dx * dx + dy * dy) <= 50
GROUP BY 1
