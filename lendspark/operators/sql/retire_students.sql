-- Delete requests: soft delete borrowers with loans, delete the first request otherwise.
WITH r AS (SELECT DISTINCT ON (seq) seq, student_id FROM api_requests WHERE route = 'student_delete'),
f AS (SELECT student_id, min(seq) AS first_seq FROM r GROUP BY student_id)
SELECT r.seq, r.student_id,
       CASE WHEN r.student_id IS NULL OR r.student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL) THEN 'NOT_FOUND'
            WHEN r.student_id IN (SELECT student_id FROM book_issues WHERE student_id IS NOT NULL) THEN 'SOFT_DELETED'
            WHEN r.seq = f.first_seq THEN 'DELETED' ELSE 'NOT_FOUND' END AS outcome
FROM r LEFT JOIN f USING (student_id)
