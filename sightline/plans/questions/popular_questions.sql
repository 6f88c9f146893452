SELECT row_number() OVER (ORDER BY view_count DESC, id, title)::INT AS rank, *
FROM (SELECT id, title, max(view_count) AS view_count FROM questions WHERE score > 0 GROUP BY ALL)
QUALIFY rank <= 1000
