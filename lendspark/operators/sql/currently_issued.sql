-- Open loans with book and borrower, days past due on 2026-01-01 (negative before the due date).
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT l.issue_id, l.book_id, b.title, b.isbn, l.student_id, s.roll_number, s.full_name AS student_name, l.issue_date,
       l.due_date, date_diff('day', l.due_date, DATE '2026-01-01') AS days_overdue, l.status
FROM l JOIN books b USING (book_id) JOIN students s USING (student_id)
WHERE l.status IN ('issued', 'overdue')
