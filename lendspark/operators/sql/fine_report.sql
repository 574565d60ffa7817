-- Fined loans with instalments actually paid and the balance due.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
p AS (SELECT issue_id, sum(amount_paid) AS paid FROM (SELECT DISTINCT ON (payment_id) * FROM fine_payments) GROUP BY issue_id)
SELECT l.issue_id, s.roll_number, s.full_name AS student_name, b.title, l.due_date, l.return_date, l.fine_amount,
       CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS amount_paid,
       CAST(l.fine_amount - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS balance_due, l.fine_paid
FROM l LEFT JOIN p USING (issue_id) JOIN students s USING (student_id) JOIN books b USING (book_id)
WHERE l.fine_amount > 0
