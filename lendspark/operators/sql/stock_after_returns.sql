-- Free copies after the return rule for requested loans not yet returned.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
m AS (SELECT l.book_id, count(*) AS returned FROM l
      WHERE l.status <> 'returned'
        AND l.issue_id IN (SELECT issue_id FROM api_requests WHERE route = 'return' AND issue_id IS NOT NULL)
      GROUP BY l.book_id)
SELECT m.book_id, m.returned, b.available_copies AS available_before, b.available_copies + m.returned AS available_after,
       b.available_copies + m.returned > b.total_copies AS overflow
FROM m JOIN books b USING (book_id)
