-- The counted executions that checkpoints keep.
SELECT *
FROM processed_executions
WHERE position <= 5000
