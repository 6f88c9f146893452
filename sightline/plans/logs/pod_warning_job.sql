SELECT DISTINCT entry_id, logged_at, resource.name AS pod, body
FROM service_logs
WHERE resource.type = 'k8s_pod' AND severity = 'WARNING'
