-- Status before and after the overdue sweep of 2026-01-01.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT issue_id, status AS status_before,
       CASE WHEN status = 'issued' AND return_date IS NULL AND due_date < DATE '2026-01-01' THEN 'overdue' ELSE status END
         AS status_after
FROM l
