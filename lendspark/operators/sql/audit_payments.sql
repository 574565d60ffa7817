-- One INSERT audit row per distinct payment.
SELECT DISTINCT ON (payment_id) payment_id AS record_id, 'fine_payments' AS table_name, 'INSERT' AS action,
       CAST(NULL AS VARCHAR) AS changed_by,
       'issue_id=' || CAST(issue_id AS VARCHAR) || ' | amount=' || CAST(CAST(amount_paid AS DECIMAL(8,2)) AS VARCHAR) AS details
FROM fine_payments
