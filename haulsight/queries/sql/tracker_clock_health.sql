SELECT id, count(*) AS readings,
       count(*) FILTER (lead > 0) AS ahead,
       max(lead) FILTER (lead > 0) AS most_seconds_ahead,
       count(*) FILTER (lead < -30 * 86400) AS reset,
       count(*) FILTER (set_back > 60 AND ticked < set_back AND abs(waited - ticked) < ticked / 2) AS backwards
FROM (
    SELECT id, (epoch_us(timestamp) - epoch_us(loaded_at)) / 1e6 AS lead,
           (epoch_us(lag(timestamp, 2) OVER w) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS set_back,
           (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS ticked,
           (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER w)) / 1e6 AS waited
    FROM stamped_log
    WINDOW w AS (PARTITION BY id ORDER BY loaded_at, log_id))
GROUP BY id
