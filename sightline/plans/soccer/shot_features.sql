WITH shots AS (
    SELECT *, coalesce(list_contains([tag.id FOR tag IN tags], 101), false) AS is_goal,
           (100 - positions[1].x) * 109 / 100 AS dx, (45 - positions[1].y) * 54 / 100 AS dy
    FROM soccer_events
    WHERE eventname = 'Shot' OR (eventname = 'Free Kick' AND subeventname IN ('Free kick shot', 'Penalty'))
)
SELECT id, CASE competition WHEN 'World Cup' THEN 'predict' ELSE 'train' END AS split,
       subeventname AS shot_type, is_goal, sqrt(dx * dx + dy * dy) AS shot_distance,
       degrees(atan2(7.32 * dx, dx * dx + dy * dy - 3.66 * 3.66)) AS shot_angle
FROM shots
WHERE competition IS NOT NULL
