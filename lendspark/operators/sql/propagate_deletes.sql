-- Rows touched when inactive staff accounts are deleted, per child reference.
WITH g AS (SELECT DISTINCT admin_id FROM admins WHERE NOT is_active)
SELECT 'admin_sessions' AS child_table, 'admin_id' AS child_column, 'cascade' AS action,
       (SELECT count(*) FROM admin_sessions WHERE admin_id IN (SELECT admin_id FROM g)) AS rows_affected
UNION ALL SELECT 'book_issues', 'issued_by', 'set_null', (SELECT count(*) FROM book_issues WHERE issued_by IN (SELECT admin_id FROM g))
UNION ALL SELECT 'book_issues', 'returned_to', 'set_null', (SELECT count(*) FROM book_issues WHERE returned_to IN (SELECT admin_id FROM g))
UNION ALL SELECT 'fine_payments', 'collected_by', 'set_null', (SELECT count(*) FROM fine_payments WHERE collected_by IN (SELECT admin_id FROM g))
