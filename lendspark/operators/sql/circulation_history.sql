-- Loans issued, returned, out and overdue per calendar day, each day counted from the ledger on its own.
WITH l AS (SELECT DISTINCT ON (issue_id) issue_id, issue_date, due_date, return_date, lower(trim(status)) AS status FROM book_issues),
p AS (SELECT * FROM l WHERE NOT (status = 'returned' AND return_date IS NULL)),
days AS (SELECT unnest(generate_series((SELECT min(issue_date) FROM p), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day)
SELECT day, count(*) FILTER (issue_date = day) AS issued, count(*) FILTER (return_date = day) AS returned,
       count(*) FILTER (issue_date <= day AND (return_date IS NULL OR return_date > day)) AS loans_out,
       count(*) FILTER (issue_date <= day AND (return_date IS NULL OR return_date > day) AND status <> 'lost' AND due_date < day) AS loans_overdue
FROM days CROSS JOIN p GROUP BY day
