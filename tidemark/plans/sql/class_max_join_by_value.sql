-- Rows paired with every class whose maximum equals their score.
WITH m AS (SELECT class, max(score) AS mx FROM class_scores GROUP BY class HAVING max(score) IS NOT NULL)
SELECT s.name, s.class, m.mx AS max FROM class_scores s JOIN m ON s.score = m.mx
