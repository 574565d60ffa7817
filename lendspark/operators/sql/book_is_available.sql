-- Whether each title asked for at the issue desk has a free copy.
SELECT r.book_id, coalesce(b.available_copies > 0, false) AS is_available
FROM (SELECT DISTINCT book_id FROM api_requests WHERE route = 'issue' AND book_id IS NOT NULL) r
LEFT JOIN books b USING (book_id)
