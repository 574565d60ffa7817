-- Books whose free copies break free = total - open loans, with the part lost loans explain.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
c AS (SELECT book_id, count(*) FILTER (WHERE status IN ('issued', 'overdue')) AS open_loans,
             count(*) FILTER (WHERE status = 'lost') AS lost_loans FROM l GROUP BY book_id),
d AS (SELECT b.book_id, b.total_copies, b.available_copies, coalesce(c.open_loans, 0) AS open_loans,
             coalesce(c.lost_loans, 0) AS lost_loans,
             b.total_copies - coalesce(c.open_loans, 0) - b.available_copies AS drift
      FROM books b LEFT JOIN c USING (book_id))
SELECT *, CASE WHEN drift > 0 THEN least(drift, lost_loans) ELSE 0 END AS explained_by_lost FROM d WHERE drift <> 0
