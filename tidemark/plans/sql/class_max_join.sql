-- Rows reaching their own class's maximum score.
WITH m AS (SELECT class, max(score) AS mx FROM class_scores GROUP BY class)
SELECT s.name, s.class, m.mx AS max FROM class_scores s JOIN m ON s.class = m.class AND s.score = m.mx
