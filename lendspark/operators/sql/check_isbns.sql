-- ISBN-13 check digits recomputed from the first twelve digits.
WITH c AS (SELECT book_id, isbn, regexp_replace(isbn, '[\s-]', '', 'g') AS clean_isbn FROM books),
e AS (SELECT *, CASE WHEN regexp_full_match(clean_isbn, '[0-9]{13}') THEN
         substr(clean_isbn, 1, 12) || CAST((10 - (
           list_sum([CAST(substr(clean_isbn, i, 1) AS INTEGER) * (CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)
                     FOR i IN range(1, 13)]) % 10)) % 10 AS VARCHAR) END AS expected_isbn FROM c)
SELECT book_id, isbn, clean_isbn, expected_isbn, coalesce(clean_isbn = expected_isbn, false) AS is_valid FROM e
