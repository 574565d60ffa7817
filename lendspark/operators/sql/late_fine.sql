-- Every loan priced by the fine rule from its own dates.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT issue_id, due_date, return_date, date_diff('day', due_date, return_date) AS days_late,
       CAST(CASE WHEN date_diff('day', due_date, return_date) > 0
                 THEN least(date_diff('day', due_date, return_date) * 5.00, 500.00) ELSE 0 END AS DECIMAL(8,2)) AS late_fine
FROM l
