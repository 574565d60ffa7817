-- Child rows whose non-NULL reference has no parent.
SELECT DISTINCT * FROM (
  SELECT 'admin_sessions' AS table_name, 'admin_id' AS rule, session_id AS record_key FROM admin_sessions
    WHERE admin_id IS NOT NULL AND admin_id NOT IN (SELECT admin_id FROM admins WHERE admin_id IS NOT NULL)
  UNION ALL SELECT 'book_issues', 'issued_by', CAST(issue_id AS VARCHAR) FROM book_issues
    WHERE issued_by IS NOT NULL AND issued_by NOT IN (SELECT admin_id FROM admins WHERE admin_id IS NOT NULL)
  UNION ALL SELECT 'book_issues', 'returned_to', CAST(issue_id AS VARCHAR) FROM book_issues
    WHERE returned_to IS NOT NULL AND returned_to NOT IN (SELECT admin_id FROM admins WHERE admin_id IS NOT NULL)
  UNION ALL SELECT 'fine_payments', 'collected_by', CAST(payment_id AS VARCHAR) FROM fine_payments
    WHERE collected_by IS NOT NULL AND collected_by NOT IN (SELECT admin_id FROM admins WHERE admin_id IS NOT NULL)
  UNION ALL SELECT 'books', 'category_id', CAST(book_id AS VARCHAR) FROM books
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
  UNION ALL SELECT 'books', 'publisher_id', CAST(book_id AS VARCHAR) FROM books
    WHERE publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT publisher_id FROM publishers WHERE publisher_id IS NOT NULL)
  UNION ALL SELECT 'book_authors', 'book_id', CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR) FROM book_authors
    WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
  UNION ALL SELECT 'book_issues', 'book_id', CAST(issue_id AS VARCHAR) FROM book_issues
    WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
  UNION ALL SELECT 'book_authors', 'author_id', CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR) FROM book_authors
    WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL)
  UNION ALL SELECT 'book_issues', 'student_id', CAST(issue_id AS VARCHAR) FROM book_issues
    WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)
  UNION ALL SELECT 'fine_payments', 'issue_id', CAST(payment_id AS VARCHAR) FROM fine_payments
    WHERE issue_id IS NOT NULL AND issue_id NOT IN (SELECT issue_id FROM book_issues WHERE issue_id IS NOT NULL))
