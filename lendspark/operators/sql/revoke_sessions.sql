-- Active sessions of known admins whose token belongs to an inactive account.
WITH j AS (SELECT s.*, a.is_active AS admin_active FROM admin_sessions s LEFT JOIN admins a USING (admin_id)),
t AS (SELECT DISTINCT token_hash FROM j WHERE NOT admin_active)
SELECT session_id, admin_id, token_hash FROM j
WHERE is_active AND admin_active IS NOT NULL AND token_hash IN (SELECT token_hash FROM t)
