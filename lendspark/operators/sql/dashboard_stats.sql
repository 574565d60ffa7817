-- One row of headline figures on 2026-01-01.
WITH l AS (SELECT DISTINCT ON (issue_id) * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM book_issues)
SELECT (SELECT count(*) FROM books) AS total_books,
       (SELECT coalesce(sum(available_copies), 0) FROM books) AS available_books,
       (SELECT coalesce(sum(total_copies - available_copies), 0) FROM books) AS issued_books,
       (SELECT count(*) FROM l WHERE status = 'returned') AS returned_books,
       (SELECT count(*) FROM students WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active') AS total_students,
       (SELECT count(*) FROM l WHERE status IN ('issued', 'overdue') AND due_date < DATE '2026-01-01') AS late_returns,
       (SELECT CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(18,2)) FROM l WHERE fine_paid) AS fine_collected,
       (SELECT CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(18,2)) FROM l WHERE NOT fine_paid) AS fine_pending
