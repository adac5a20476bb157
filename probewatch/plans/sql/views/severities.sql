-- The alert severities with their rank and the |z| to exceed.
SELECT severity, rank, bound::DOUBLE AS bound
FROM (VALUES ('LOW', 1, 0.5), ('MEDIUM', 2, 0.8), ('HIGH', 3, 1.2), ('CRITICAL', 4, 1.5))
    AS scale(severity, rank, bound)
