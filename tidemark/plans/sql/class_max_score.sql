-- The maximum score of each class.
SELECT class, max(score) AS max_score FROM class_scores GROUP BY class
