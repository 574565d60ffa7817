-- Sessions per admin and the last login from the latest session of active accounts.
WITH s AS (SELECT admin_id, count(*) AS n, max(timezone('UTC', created_at)) AS latest FROM admin_sessions GROUP BY admin_id)
SELECT a.admin_id, coalesce(s.n, 0) AS sessions,
       CASE WHEN a.is_active AND s.latest IS NOT NULL THEN s.latest ELSE a.last_login END AS last_login
FROM admins a LEFT JOIN s USING (admin_id)
