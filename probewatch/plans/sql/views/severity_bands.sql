-- The range (above, up_to] of |z| that each severity covers, NORMAL included.
SELECT severity, rank, bound + 1e-9 AS above,
    lead(bound + 1e-9, 1, 'infinity'::DOUBLE) OVER (ORDER BY rank) AS up_to
FROM (SELECT * FROM severities UNION ALL SELECT 'NORMAL', 0, -1)
