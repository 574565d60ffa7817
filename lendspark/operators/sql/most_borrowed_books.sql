-- Times lent, loans stored as issued and mean days held (exact, half away from zero) per known title.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues),
agg AS (
  SELECT book_id, count(*) AS n, count(*) FILTER (WHERE status = 'issued') AS currently_out,
         sum(date_diff('day', issue_date, coalesce(return_date, DATE '2026-01-01'))) AS s
  FROM l GROUP BY book_id)
SELECT a.book_id, b.title, b.isbn, c.category_name, a.n AS times_borrowed, a.currently_out,
       CAST(CAST(CASE WHEN a.s >= 0 THEN (20 * a.s + a.n) // (2 * a.n) ELSE -((20 * (-a.s) + a.n) // (2 * a.n)) END
                 AS DECIMAL(18,0)) / 10 AS DECIMAL(10,1)) AS avg_days_held
FROM agg a JOIN books b USING (book_id) JOIN categories c USING (category_id)
