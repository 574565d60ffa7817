-- Rows breaking the schema's row checks; a condition involving NULL passes.
SELECT DISTINCT * FROM (
  SELECT 'books' AS table_name, 'available_in_range' AS rule, CAST(book_id AS VARCHAR) AS record_key FROM books
    WHERE NOT coalesce(available_copies >= 0 AND available_copies <= total_copies, true)
  UNION ALL SELECT 'books', 'total_non_negative', CAST(book_id AS VARCHAR) FROM books WHERE NOT coalesce(total_copies >= 0, true)
  UNION ALL SELECT 'books', 'price_non_negative', CAST(book_id AS VARCHAR) FROM books WHERE NOT coalesce(price >= 0, true)
  UNION ALL SELECT 'students', 'semester_range', CAST(student_id AS VARCHAR) FROM students
    WHERE NOT coalesce(semester BETWEEN 1 AND 12, true)
  UNION ALL SELECT 'book_issues', 'due_after_issue', CAST(issue_id AS VARCHAR) FROM book_issues
    WHERE NOT coalesce(due_date >= issue_date, true)
  UNION ALL SELECT 'book_issues', 'fine_non_negative', CAST(issue_id AS VARCHAR) FROM book_issues
    WHERE NOT coalesce(fine_amount >= 0, true)
  UNION ALL SELECT 'fine_payments', 'payment_positive', CAST(payment_id AS VARCHAR) FROM fine_payments
    WHERE NOT coalesce(amount_paid > 0, true))
