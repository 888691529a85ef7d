-- Actual against predicted users, after ten dates of history, with the latest scores.
WITH predicted AS (
    SELECT DISTINCT source, application, epoch_ms(epoch_ms(ds)) AS ds, yhat
    FROM forecast_history
    WHERE report = 'p3'
    QUALIFY rank() OVER (ORDER BY run_date DESC, attempt DESC) = 1
), actual AS (
    SELECT source, application, epoch_ms(time_stamp) AS ds,
           count(DISTINCT target_address)::DOUBLE AS y
    FROM datapoint
    GROUP BY ALL
), test AS (
    SELECT source, application, 'test' AS role, ds, y, yhat
    FROM actual JOIN predicted USING (source, application, ds)
    WHERE yhat IS NOT NULL
), history AS (
    SELECT source, application, 'history' AS role, ds, y, NULL AS yhat
    FROM actual
    JOIN (SELECT source, application, min(ds) AS first_test FROM test GROUP BY ALL)
        USING (source, application)
    WHERE ds < first_test
    QUALIFY dense_rank() OVER (PARTITION BY source, application ORDER BY ds::DATE DESC) <= 10
), newest_scores AS (
    SELECT * FROM score_history
    WHERE report = 'p3'
    QUALIFY rank() OVER (PARTITION BY source, application ORDER BY run_date DESC, attempt DESC) = 1
)
SELECT *
FROM (SELECT * FROM test UNION ALL SELECT * FROM history)
LEFT JOIN (SELECT source, application, max(test_rmse) AS test_rmse, max(test_mape) AS test_mape
           FROM newest_scores GROUP BY ALL) USING (source, application)
