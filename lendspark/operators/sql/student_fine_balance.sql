-- Per student: fines charged, flagged paid, and still owed by the flag.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
m AS (SELECT student_id, sum(fine_amount) AS c, sum(fine_amount) FILTER (WHERE fine_paid) AS p FROM l GROUP BY student_id)
SELECT s.student_id, CAST(coalesce(m.c, 0) AS DECIMAL(18,2)) AS total_fine_charged,
       CAST(coalesce(m.p, 0) AS DECIMAL(18,2)) AS total_fine_paid,
       CAST(coalesce(m.c, 0) - coalesce(m.p, 0) AS DECIMAL(18,2)) AS fine_balance
FROM students s LEFT JOIN m USING (student_id)
