-- Eight statistics of every score, per hourly report and run date.
WITH scores AS (
    SELECT report, run_date, series_length::DOUBLE AS series_length, test_rmse, test_mape,
           std_mape, min_error_rate, max_error_rate, median_error_rate, test_mape_98, total_run_time
    FROM score_history
    WHERE regexp_full_match(report, 'p[1-9]')
      AND run_date >= DATE '2024-03-30' AND run_date < DATE '2024-04-06'
)
SELECT report, run_date, 'count' AS statistic,
       count(COLUMNS(* EXCLUDE (report, run_date)))::DOUBLE
FROM scores GROUP BY report, run_date
UNION ALL
SELECT report, run_date, 'mean' AS statistic,
       avg(COLUMNS(* EXCLUDE (report, run_date)))
FROM scores GROUP BY report, run_date
UNION ALL
SELECT report, run_date, 'std' AS statistic,
       stddev_samp(COLUMNS(* EXCLUDE (report, run_date)))
FROM scores GROUP BY report, run_date
UNION ALL
SELECT report, run_date, 'min' AS statistic,
       min(COLUMNS(* EXCLUDE (report, run_date)))
FROM scores GROUP BY report, run_date
UNION ALL
SELECT report, run_date, '25%' AS statistic,
       quantile_cont(COLUMNS(* EXCLUDE (report, run_date)), 0.25)
FROM scores GROUP BY report, run_date
UNION ALL
SELECT report, run_date, '50%' AS statistic,
       quantile_cont(COLUMNS(* EXCLUDE (report, run_date)), 0.5)
FROM scores GROUP BY report, run_date
UNION ALL
SELECT report, run_date, '75%' AS statistic,
       quantile_cont(COLUMNS(* EXCLUDE (report, run_date)), 0.75)
FROM scores GROUP BY report, run_date
UNION ALL
SELECT report, run_date, 'max' AS statistic,
       max(COLUMNS(* EXCLUDE (report, run_date)))
FROM scores GROUP BY report, run_date
