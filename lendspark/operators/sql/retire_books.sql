-- Delete requests: soft delete with loan history, delete the first request otherwise.
WITH r AS (SELECT DISTINCT ON (seq) seq, book_id FROM api_requests WHERE route = 'book_delete'),
f AS (SELECT book_id, min(seq) AS first_seq FROM r GROUP BY book_id)
SELECT r.seq, r.book_id,
       CASE WHEN r.book_id IS NULL OR r.book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL) THEN 'NOT_FOUND'
            WHEN r.book_id IN (SELECT book_id FROM book_issues WHERE book_id IS NOT NULL) THEN 'SOFT_DELETED'
            WHEN r.seq = f.first_seq THEN 'DELETED' ELSE 'NOT_FOUND' END AS outcome
FROM r LEFT JOIN f USING (book_id)
