-- Each leaf of the deployed forest as a rectangle, with its share of the score's exponent.
WITH RECURSIVE boxes(node_id, t_above, t_to, z_above, z_to) AS (
    SELECT node_id, '-inf'::DOUBLE, 'inf'::DOUBLE, '-inf'::DOUBLE, 'inf'::DOUBLE
    FROM forest_nodes WHERE node_depth = 0
    UNION ALL
    SELECT if(goes_left, left_id, right_id),
        if(feature = 'temperature' AND NOT goes_left, greatest(t_above, split_value), t_above),
        if(feature = 'temperature' AND goes_left, least(t_to, split_value), t_to),
        if(feature = 'z_score' AND NOT goes_left, greatest(z_above, split_value), z_above),
        if(feature = 'z_score' AND goes_left, least(z_to, split_value), z_to)
    FROM boxes JOIN forest_nodes USING (node_id), unnest([true, false]) AS sides(goes_left)
    WHERE feature <> 'leaf'
), depths AS (
    SELECT *, CASE WHEN sample_count <= 2 THEN sample_count - 1
        ELSE 2 * (ln(sample_count - 1) + 0.5772156649) - 2 * (sample_count - 1) / sample_count
    END AS expected
    FROM forest_nodes
)
SELECT t_above, t_to, z_above, z_to, score_cutoff,
    (node_depth + expected) / (SELECT sum(expected) FROM depths WHERE node_depth = 0) AS exponent
FROM boxes JOIN depths USING (node_id) WHERE feature = 'leaf'
