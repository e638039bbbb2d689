-- uses: feature_matrix_export
SELECT feature_no::INT AS feature_no, count(*) FILTER (NOT is_recent) AS baseline_windows,
       count(*) FILTER (is_recent) AS recent_windows, avg(exact) FILTER (NOT is_recent) AS baseline_mean,
       avg(exact) FILTER (is_recent) AS recent_mean, max(gap) AS drift
FROM (
    SELECT *, abs(sum(is_recent::INT) OVER so_far / nullif(sum(is_recent::INT) OVER whole, 0)
                  - sum(1 - is_recent::INT) OVER so_far / nullif(sum(1 - is_recent::INT) OVER whole, 0)) AS gap
    FROM (
        SELECT window_start_ms > (SELECT quantile_disc(window_start_ms, 0.7) FROM feature_matrix_export) AS is_recent,
               unnest(range(1, len(features) + 1)) AS feature_no, unnest(features) AS exact
        FROM feature_matrix_export
    )
    WINDOW whole AS (PARTITION BY feature_no), so_far AS (PARTITION BY feature_no ORDER BY round(exact, 9))
)
GROUP BY ALL
