-- Free copies after the insert rule for loans issued on or after 2025-12-01.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
c AS (SELECT book_id, count(*) AS inserted FROM l WHERE issue_date >= DATE '2025-12-01' GROUP BY book_id)
SELECT b.book_id, b.available_copies AS available_before, coalesce(c.inserted, 0) AS inserted,
       b.available_copies - coalesce(c.inserted, 0) AS available_after
FROM books b LEFT JOIN c USING (book_id)
