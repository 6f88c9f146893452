WITH kept AS (
    SELECT DISTINCT * FROM conversations
    WHERE turn IS NOT NULL AND text IS NOT NULL AND role IN ('system', 'user', 'assistant')
)
SELECT conv_id, (count(*) OVER earlier + 1)::INT AS position, turn, text AS message,
       string_agg(text, chr(10)) FILTER (role = 'system') OVER earlier AS context,
       coalesce(list({'role': role, 'text': text}) FILTER (role <> 'system') OVER earlier, []) AS history
FROM kept
WINDOW earlier AS (
    PARTITION BY conv_id ORDER BY turn, role, text ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY role = 'user'
