WITH newest AS (
    SELECT * FROM questions QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC) = 1
)
SELECT id, embedding FROM newest WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
