-- Applications ranked by their rows, with their distinct sources, endpoints and series.
SELECT application, count(*) AS n_rows, count(*) FILTER (app_rsp_time > 0) AS n_measured,
       count(DISTINCT source) AS n_sources, count(DISTINCT target_address) AS n_targets,
       count(DISTINCT (source, target_address)) AS n_series,
       row_number() OVER (ORDER BY count(*) DESC, application) AS application_rank
FROM datapoint
GROUP BY application
