-- Rank within class by score, highest first, nulls last; ties share a rank.
SELECT name, class, score,
       CAST(rank() OVER (PARTITION BY class ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank
FROM class_scores
