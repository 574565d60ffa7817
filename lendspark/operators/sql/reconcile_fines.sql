-- Loans whose stored fine, paid flag or payments disagree.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(trim(status)) AS status) FROM book_issues),
p AS (SELECT issue_id, sum(amount_paid) AS paid FROM (SELECT DISTINCT ON (payment_id) * FROM fine_payments) GROUP BY issue_id),
f AS (SELECT issue_id, fine_amount,
             CASE WHEN return_date > due_date THEN least((return_date - due_date) * 5.00, 500.00) ELSE 0 END::DECIMAL(8, 2) AS expected_fine,
             coalesce(paid, 0)::DECIMAL(18, 2) AS amount_paid, fine_paid,
             CASE WHEN status <> 'returned' AND fine_amount <= 0 THEN false ELSE coalesce(paid, 0) >= fine_amount END AS expected_paid
      FROM l LEFT JOIN p USING (issue_id))
SELECT * FROM (SELECT *, fine_amount <> expected_fine AS wrong_fine, fine_paid <> expected_paid AS wrong_flag,
                      amount_paid > 0 AND amount_paid > fine_amount AS overpaid FROM f)
WHERE wrong_fine OR wrong_flag OR overpaid
