-- Session validity at 2026-01-15 12:00 UTC and the first reason it fails.
WITH j AS (SELECT s.session_id, s.admin_id, a.username, a.role, s.is_active, a.is_active AS admin_active,
                  a.admin_id IS NOT NULL AS known, s.expires_at
           FROM admin_sessions s LEFT JOIN admins a USING (admin_id)),
r AS (SELECT *, CASE WHEN NOT known THEN 'unknown_admin' WHEN NOT is_active THEN 'session_revoked'
                     WHEN NOT admin_active THEN 'account_inactive'
                     WHEN expires_at < TIMESTAMP '2026-01-15 12:00:00' THEN 'expired' END AS reason FROM j)
SELECT session_id, admin_id, username, role, reason IS NULL AS is_valid, reason FROM r
