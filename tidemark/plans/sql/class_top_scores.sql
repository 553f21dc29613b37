-- Rows holding their class's best rank (nulls rank last), ties kept.
SELECT name, class, score FROM (
    SELECT *, rank() OVER (PARTITION BY class ORDER BY score DESC NULLS LAST) AS r FROM class_scores
) WHERE r = 1
