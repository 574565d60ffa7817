-- First page (10 positions) of loans stored as overdue, newest first, joined after paging.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
m AS (SELECT * FROM l WHERE status = 'overdue'),
n AS (SELECT count(*) AS total_rows FROM m),
pg AS (SELECT * FROM m ORDER BY issue_id DESC LIMIT 10)
SELECT pg.issue_id, pg.book_id, b.title, b.isbn, pg.student_id, s.roll_number, s.full_name AS student_name, pg.issue_date,
       pg.due_date, pg.return_date, pg.fine_amount, pg.fine_paid, pg.status, 1 AS page, 10 AS page_size, n.total_rows,
       CAST(greatest(1, ceil(n.total_rows / 10.0)) AS INTEGER) AS total_pages
FROM pg JOIN books b USING (book_id) JOIN students s USING (student_id), n
