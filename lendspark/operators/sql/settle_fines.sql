-- Seed-rule settlement of fined, unpaid, never-paid returned loans.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
c AS (SELECT * FROM l WHERE status = 'returned' AND fine_amount > 0 AND NOT fine_paid
        AND issue_id NOT IN (SELECT issue_id FROM fine_payments WHERE issue_id IS NOT NULL))
SELECT issue_id, CASE WHEN issue_id % 10 <= 5 THEN 'full' ELSE 'partial' END AS settlement,
       CAST(CASE WHEN issue_id % 10 <= 5 THEN fine_amount ELSE round(fine_amount * 0.4, 2) END AS DECIMAL(8,2)) AS amount_paid,
       returned_to AS collected_by, issue_id % 10 <= 5 AS fine_paid_after
FROM c WHERE issue_id % 10 <= 7
