-- Per student: loans ever, open, overdue on 2026-01-01, fines charged and flagged paid.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
m AS (
  SELECT student_id, count(*) AS total, count(*) FILTER (WHERE status IN ('issued', 'overdue')) AS held,
         count(*) FILTER (WHERE status = 'overdue' OR (status = 'issued' AND due_date < DATE '2026-01-01')) AS overdue,
         sum(fine_amount) AS charged, sum(fine_amount) FILTER (WHERE fine_paid) AS paid
  FROM l GROUP BY student_id)
SELECT s.student_id, s.roll_number, s.full_name, s.department, s.status, coalesce(m.total, 0) AS total_books_borrowed,
       m.held AS books_currently_held, m.overdue AS overdue_count,
       CAST(coalesce(m.charged, 0) AS DECIMAL(18,2)) AS total_fine_charged,
       CAST(coalesce(m.paid, 0) AS DECIMAL(18,2)) AS total_fine_paid
FROM students s LEFT JOIN m USING (student_id)
