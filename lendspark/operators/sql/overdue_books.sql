-- Open loans due before 2026-01-01 with known book and student, and the fine owed on that day.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT l.issue_id, b.title, b.isbn, s.roll_number, s.full_name AS student_name, s.phone, l.issue_date, l.due_date,
       date_diff('day', l.due_date, DATE '2026-01-01') AS days_overdue,
       CAST(least(date_diff('day', l.due_date, DATE '2026-01-01') * 5.00, 500.00) AS DECIMAL(8,2)) AS estimated_fine
FROM l JOIN books b USING (book_id) JOIN students s USING (student_id)
WHERE l.status IN ('issued', 'overdue') AND l.due_date < DATE '2026-01-01'
