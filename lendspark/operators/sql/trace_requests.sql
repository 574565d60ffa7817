-- The session each write request was made under: the latest login of its account that was still live.
SELECT r.seq, r.admin_id, r.route, r.received_at,
       (SELECT s.session_id FROM admin_sessions s
        WHERE s.admin_id = r.admin_id AND s.created_at <= r.received_at AND s.expires_at::TIMESTAMP >= r.received_at::TIMESTAMP
        ORDER BY s.created_at DESC, s.session_id LIMIT 1) AS session_id
FROM (SELECT DISTINCT seq, admin_id, route, received_at FROM api_requests) r
