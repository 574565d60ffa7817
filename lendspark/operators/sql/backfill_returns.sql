-- Open or lost loans closed at the date of their first return request.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
q AS (SELECT issue_id, arg_min(received_at, seq) AS at, arg_min(admin_id, seq) AS admin_id
      FROM (SELECT DISTINCT ON (seq) * FROM api_requests) WHERE route = 'return' AND issue_id IS NOT NULL GROUP BY issue_id),
j AS (SELECT l.issue_id, l.due_date, l.fine_paid, CAST(timezone('UTC', q.at) AS DATE) AS return_date, q.admin_id
      FROM l JOIN q USING (issue_id) WHERE l.status IN ('issued', 'overdue', 'lost'))
SELECT issue_id, return_date,
       CAST(CASE WHEN date_diff('day', due_date, return_date) > 0 THEN least(date_diff('day', due_date, return_date) * 5.00, 500.00)
                 ELSE 0 END AS DECIMAL(8,2)) AS fine_amount,
       fine_paid, 'returned' AS status, admin_id AS returned_to
FROM j
