WITH newest AS (
    SELECT * FROM questions QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC) = 1
), examples AS (
    SELECT * FROM newest WHERE title <> '' AND topic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY view_count DESC, id) = 1
), shown AS (
    SELECT list('Question: ' || title || e'\nTopic: ' || topic || e'\n\n' ORDER BY view_count DESC, id) AS texts
    FROM examples
)
SELECT id, shots,
       concat(e'Decide the topic of a question.\n\n', array_to_string(texts[:shots], ''),
              'Question: ', title, e'\nTopic:\n') AS prompt
FROM (SELECT *, unnest([0, 1, 2]) AS shots FROM newest WHERE title <> '' AND topic IS NULL), shown
