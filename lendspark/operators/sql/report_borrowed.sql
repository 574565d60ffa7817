-- First page (10 rows) of loans out, soonest due first, with page metadata.
WITH o AS (WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT l.issue_id, l.book_id, b.title, b.isbn, l.student_id, s.roll_number, s.full_name AS student_name, l.issue_date,
       l.due_date, date_diff('day', l.due_date, DATE '2026-01-01') AS days_overdue, l.status
FROM l JOIN books b USING (book_id) JOIN students s USING (student_id)
WHERE l.status IN ('issued', 'overdue')),
n AS (SELECT count(*) AS total_rows FROM o)
SELECT o.*, 1 AS page, 10 AS page_size, n.total_rows, CAST(greatest(1, ceil(n.total_rows / 10.0)) AS INTEGER) AS total_pages
FROM o, n ORDER BY due_date, issue_id LIMIT 10
