-- Final stock per book after copy-count changes applied in seq order.
WITH r AS (SELECT DISTINCT ON (seq) seq, book_id, book.total_copies AS n FROM api_requests
           WHERE route = 'book_update' AND list_contains(set_fields, 'total_copies')),
a AS (SELECT r.* FROM r JOIN books b USING (book_id) WHERE n IS NOT NULL AND n >= 0),
g AS (SELECT book_id, count(*) AS requests_applied, arg_max(n, seq) AS last_n, min(n) AS min_n FROM a GROUP BY book_id)
SELECT g.book_id, g.requests_applied, g.last_n AS total_copies,
       CAST(g.last_n - least(b.total_copies - b.available_copies, g.min_n) AS INTEGER) AS available_copies
FROM g JOIN books b USING (book_id)
