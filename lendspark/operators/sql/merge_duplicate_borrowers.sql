-- Borrowers tied by a roll number, e-mail or phone, merged into the smallest id that can be reached.
WITH RECURSIVE held AS (
    SELECT student_id, kind, lower(strip_accents(regexp_replace(value, '^\s+|\s+$', '', 'g'))) AS value
    FROM (SELECT student_id, roll_number, email, phone FROM students) UNPIVOT (value FOR kind IN (roll_number, email, phone))),
tied AS (SELECT DISTINCT a.student_id AS a, b.student_id AS b FROM held a JOIN held b USING (kind, value) WHERE value <> '' AND a.student_id <> b.student_id),
reached(a, b) AS (SELECT a, b FROM tied UNION SELECT r.a, t.b FROM reached r JOIN tied t ON r.b = t.a),
merged AS (SELECT a AS student_id, min(b) AS survivor_id FROM reached GROUP BY a HAVING min(b) < a)
SELECT m.student_id, m.survivor_id, count(DISTINCT i.issue_id) AS loans_moved
FROM merged m LEFT JOIN book_issues i USING (student_id) GROUP BY ALL
