-- Overdue loans on 2026-01-01 and their estimated fines per borrower department and semester.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
o AS (SELECT l.student_id, upper(regexp_replace(s.department, '^\s+|\s+$', '', 'g')) AS department, s.semester,
             CAST(least(date_diff('day', l.due_date, DATE '2026-01-01') * 5.00, 500.00) AS DECIMAL(8,2)) AS fine
      FROM l JOIN students s USING (student_id)
      WHERE l.status IN ('issued', 'overdue') AND l.due_date < DATE '2026-01-01'
        AND l.book_id IN (SELECT book_id FROM books WHERE book_id IS NOT NULL))
SELECT department, semester, count(*) AS overdue_loans, count(DISTINCT student_id) AS borrowers,
       CAST(sum(fine) AS DECIMAL(18,2)) AS estimated_fines
FROM o GROUP BY department, semester
ORDER BY estimated_fines DESC, department NULLS FIRST, semester NULLS FIRST
