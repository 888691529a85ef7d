-- The flows of each source that the attribute join loses or multiplies.
WITH flows AS (
    SELECT source, target_attribute_id AS id,
           (SELECT count(*) FROM target_attribute
            WHERE attribute_id = d.target_attribute_id) AS matches,
           (SELECT count(DISTINCT location) FROM target_attribute
            WHERE attribute_id = d.target_attribute_id) AS locations
    FROM datapoint d
)
SELECT source, count(*) AS n_rows, count(*) FILTER (id IS NULL) AS n_null_id,
       count(id) FILTER (matches = 0) AS n_unknown_id,
       count(*) FILTER (matches >= 2) AS n_repeated_id,
       count(*) FILTER (matches > 0 AND locations = 0) AS n_no_location,
       count(*) FILTER (locations >= 2) AS n_many_locations,
       sum(greatest(1, matches))::BIGINT AS n_joined
FROM flows
GROUP BY source
