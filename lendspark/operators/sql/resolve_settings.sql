-- Typed policy values: latest row per key, trimmed and case-insensitive, with fallbacks.
WITH s AS (SELECT lower(trim(setting_key)) AS k, trim(setting_value) AS v, updated_at FROM settings),
pick AS (SELECT k, arg_max(v, updated_at) AS v FROM s GROUP BY k)
SELECT coalesce(TRY_CAST((SELECT v FROM pick WHERE k = 'fine_per_day') AS DECIMAL(8,2)), 5.00) AS fine_per_day,
       coalesce(TRY_CAST((SELECT v FROM pick WHERE k = 'max_fine_per_book') AS DECIMAL(8,2)), 500.00) AS max_fine_per_book,
       coalesce(TRY_CAST((SELECT v FROM pick WHERE k = 'max_books_per_student') AS INTEGER), 3) AS max_books_per_student,
       coalesce(TRY_CAST((SELECT v FROM pick WHERE k = 'default_issue_days') AS INTEGER), 14) AS default_issue_days
