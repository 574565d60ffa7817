-- First page (10 rows) of all borrowers' loan history, newest issue first, with page metadata.
WITH o AS (WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT s.student_id, s.roll_number, s.full_name AS student_name, l.issue_id, b.title, b.isbn, l.issue_date, l.due_date,
       l.return_date, l.status, l.fine_amount, l.fine_paid
FROM l JOIN students s USING (student_id) JOIN books b USING (book_id)),
n AS (SELECT count(*) AS total_rows FROM o)
SELECT o.*, 1 AS page, 10 AS page_size, n.total_rows, CAST(greatest(1, ceil(n.total_rows / 10.0)) AS INTEGER) AS total_pages
FROM o, n ORDER BY issue_date DESC, issue_id LIMIT 10
