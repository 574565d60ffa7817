-- Bulk-loaded open or lost loans screened against shelves that start full.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
r AS (SELECT issue_id, book_id, row_number() OVER (PARTITION BY book_id ORDER BY issue_id) AS k FROM l
      WHERE status IN ('issued', 'overdue', 'lost'))
SELECT r.issue_id, r.book_id,
       CASE WHEN b.book_id IS NULL THEN 'BOOK_NOT_FOUND' WHEN r.k > b.total_copies THEN 'NO_COPIES' ELSE 'OK' END AS outcome
FROM r LEFT JOIN books b USING (book_id)
