SELECT b.book_id, b.title, b.total_copies, count(DISTINCT i.issue_id) AS loans,
       CASE WHEN b.total_copies > 0 THEN count(DISTINCT i.issue_id)::DOUBLE / b.total_copies END AS loans_per_copy
FROM books b LEFT JOIN book_issues i
    ON i.book_id = b.book_id AND i.issue_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY b.book_id, b.title, b.total_copies
