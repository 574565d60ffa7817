-- Open loans per student, 0 when none.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT s.student_id, coalesce(c.n, 0) AS active_loans
FROM (SELECT DISTINCT student_id FROM students) s
LEFT JOIN (SELECT student_id, count(*) AS n FROM l WHERE status IN ('issued', 'overdue') GROUP BY student_id) c USING (student_id)
