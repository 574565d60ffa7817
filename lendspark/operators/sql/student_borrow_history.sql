-- Every loan with known borrower and book, with the fine fields.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT s.student_id, s.roll_number, s.full_name AS student_name, l.issue_id, b.title, b.isbn, l.issue_date, l.due_date,
       l.return_date, l.status, l.fine_amount, l.fine_paid
FROM l JOIN students s USING (student_id) JOIN books b USING (book_id)
