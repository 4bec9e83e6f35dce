-- uses: facts, next_facts
SELECT *, 1 AS load_no FROM facts
UNION ALL
SELECT *, 2 FROM next_facts
