WITH requests AS (
    SELECT DISTINCT entry_id, media FROM service_logs WHERE service = 'recommend' AND len(media) >= 2
), typed AS (
    SELECT entry_id, [{
        'text': NULL::VARCHAR,
        'url': regexp_replace(address, '^gs://', 'https://storage.example/'),
        'mime_type': CASE lower(regexp_extract(address, '\.([^.]*)$', 1))
            WHEN 'png' THEN 'image/png' WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg'
            WHEN 'mp4' THEN 'video/mp4' WHEN 'mp3' THEN 'audio/mpeg' WHEN 'pdf' THEN 'application/pdf'
            ELSE 'application/octet-stream' END
    } FOR address IN media] AS files
    FROM requests
)
SELECT entry_id,
       [{'text': 'Consider the following items:', 'url': NULL::VARCHAR, 'mime_type': NULL::VARCHAR}]
       || flatten([[{'text': 'item ' || n || ':', 'url': NULL, 'mime_type': NULL}, files[n + 1]]
                   FOR n IN range(1, len(files))])
       || [{'text': 'room:', 'url': NULL, 'mime_type': NULL}, files[1],
           {'text': 'Which items fit the room?', 'url': NULL, 'mime_type': NULL}] AS parts
FROM typed
