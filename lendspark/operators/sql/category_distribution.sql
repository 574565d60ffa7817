-- Titles per category with at least one book, largest first.
SELECT c.category_id, c.category_name, count(*) AS book_count
FROM books b JOIN categories c USING (category_id)
GROUP BY c.category_id, c.category_name
ORDER BY book_count DESC, c.category_id
