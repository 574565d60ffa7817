-- Per loan: can it be returned, is a fine outstanding.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT issue_id, status, status IN ('issued', 'overdue') AS can_return, fine_amount > 0 AND NOT fine_paid AS fine_outstanding
FROM l
