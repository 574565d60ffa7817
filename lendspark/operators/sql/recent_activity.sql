-- The eight latest loans by the later of issue and return date, then issue_id.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT l.issue_id, b.title, s.full_name AS student_name, l.issue_date, l.return_date, l.status
FROM l JOIN books b USING (book_id) JOIN students s USING (student_id)
ORDER BY greatest(l.issue_date, coalesce(l.return_date, l.issue_date)) DESC, l.issue_id DESC LIMIT 8
