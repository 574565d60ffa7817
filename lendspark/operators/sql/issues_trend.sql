-- Distinct loans per issue day from 2025-12-18 on.
SELECT issue_date AS day, count(DISTINCT issue_id) AS issued_count
FROM book_issues WHERE issue_date >= DATE '2025-12-18' GROUP BY issue_date ORDER BY day
