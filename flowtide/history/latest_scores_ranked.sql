-- The newest scores of each series, ranked by MAPE within its report.
WITH newest AS (
    SELECT * FROM score_history ANTI JOIN excluded_source USING (source)
    QUALIFY rank() OVER (PARTITION BY report, source, application, target_address, location
                         ORDER BY run_date DESC, attempt DESC) = 1
), latest AS (
    SELECT report, source, application, target_address, location, run_date,
           max(test_mape) AS test_mape, max(test_rmse) AS test_rmse
    FROM newest
    GROUP BY ALL
)
SELECT *, CASE WHEN test_mape IS NOT NULL
               THEN rank() OVER (PARTITION BY report ORDER BY test_mape NULLS LAST) END AS mape_rank
FROM latest
