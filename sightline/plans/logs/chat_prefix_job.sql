WITH turns AS (
    SELECT DISTINCT conv_id, turn, role, text FROM conversations
    WHERE role IN ('system', 'user', 'assistant') AND turn IS NOT NULL AND text IS NOT NULL
)
SELECT conv_id, count(*) OVER so_far::INT AS position, turn, text AS message,
       count(*) FILTER (role = 'system') OVER so_far::INT AS context_turns,
       0 AS history_start,
       count(*) FILTER (role != 'system') OVER so_far::INT - 1 AS history_end
FROM turns
WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn, role, text)
QUALIFY role = 'user'
