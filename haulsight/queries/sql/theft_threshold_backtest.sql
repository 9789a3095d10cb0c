SELECT threshold::DOUBLE AS threshold, count(log_id) AS alerts, count(is_theft) AS reviewed,
       count(*) FILTER (is_theft) AS thefts,
       thefts / nullif(reviewed, 0) AS precision,
       thefts / nullif(max(thefts) OVER (), 0) AS recall
FROM unnest([-5, -10, -15, -20, -25, -30, -40, -50]) AS tried(threshold)
LEFT JOIN log_steps ON fuel_diff < threshold
LEFT JOIN (
    SELECT log_id, arg_max(is_theft, (reviewed_at, review_id)) AS is_theft
    FROM theft_reviews
    WHERE is_theft IS NOT NULL
    GROUP BY log_id) USING (log_id)
GROUP BY tried.threshold
