-- New book ids after the current maximum, in seq order of the create requests.
WITH r AS (SELECT DISTINCT seq FROM api_requests WHERE route = 'book_create')
SELECT seq, (SELECT max(book_id) FROM books) + row_number() OVER (ORDER BY seq) AS new_id FROM r
