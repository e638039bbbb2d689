-- uses: red_metrics_per_minute
SELECT * FROM red_metrics_per_minute
