WITH loans AS (SELECT DISTINCT ON (issue_id) issue_id, student_id, return_date, fine_amount FROM book_issues),
paid AS (SELECT issue_id, sum(amount_paid) AS paid
         FROM (SELECT DISTINCT ON (payment_id) issue_id, amount_paid FROM fine_payments) GROUP BY issue_id),
owed AS (SELECT student_id, DATE '2026-01-01' - return_date AS age, fine_amount - coalesce(paid, 0) AS balance
         FROM loans LEFT JOIN paid USING (issue_id)),
buckets(bucket, low, high) AS (VALUES ('0-30', -1000000, 30), ('31-90', 31, 90), ('91-180', 91, 180), ('older', 181, 1000000),
                                      ('unknown', NULL, NULL))
SELECT bucket, count(balance) AS loans, count(DISTINCT student_id) AS borrowers,
       coalesce(sum(balance), 0)::DECIMAL(18, 2) AS balance_due
FROM buckets LEFT JOIN owed ON balance > 0 AND (age BETWEEN low AND high OR age IS NULL AND low IS NULL)
GROUP BY bucket
