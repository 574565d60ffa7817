-- Catalog rows of active titles with a free copy.
SELECT * FROM (
WITH a AS (
  SELECT ba.book_id,
         string_agg(au.author_name, ', ' ORDER BY lower(strip_accents(au.author_name)), au.author_id) AS authors
  FROM (SELECT DISTINCT book_id, author_id FROM book_authors) ba JOIN authors au USING (author_id)
  GROUP BY ba.book_id)
SELECT b.book_id, b.isbn, b.title, b.category_id, c.category_name, b.publisher_id, p.publisher_name, b.edition,
       b.publication_year, b.total_copies, b.available_copies, b.total_copies - b.available_copies AS copies_issued,
       b.shelf_location, b.price, b.status, a.authors
FROM books b JOIN categories c USING (category_id) JOIN publishers p USING (publisher_id) LEFT JOIN a USING (book_id)
) cat WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active' AND available_copies > 0
