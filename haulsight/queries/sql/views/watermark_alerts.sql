-- The speeding table after all daily runs. Each step of the recursion is one run.
WITH RECURSIVE runs(run_day, high_watermark, alerts) AS (
    SELECT DATE '-infinity', NULL::TIMESTAMPTZ,
           NULL::STRUCT(log_id BIGINT, id BIGINT, "timestamp" TIMESTAMPTZ, location VARCHAR, speed DOUBLE)[]
    UNION ALL
    SELECT run_day, watermark,
           list(struct_pack(log_id, id, "timestamp", location, speed)) FILTER (speed > 40)
    FROM (
        SELECT run.run_day, watermark, log_id, id, timestamp, location,
               lag(timestamp) OVER w AS previous_at,
               lag(lon) OVER w AS lon0,
               lag(lat) OVER w AS lat0,
               (epoch_us(timestamp) - epoch_us(previous_at)) // 1000000 AS seconds,
               2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
                   + cos(radians(lat0)) * cos(radians(lat))
                   * pow(sin(radians(lon - lon0) / 2), 2)))
                   / nullif(seconds, 0) AS speed
        FROM (
            SELECT min(run_days.run_day) AS run_day,
                   max(coalesce(list_max([alert."timestamp" FOR alert IN alerts]), high_watermark)) AS watermark
            FROM runs JOIN run_days ON run_days.run_day > runs.run_day
            HAVING count(*) > 0) AS run
        LEFT JOIN stamped_log ON load_day <= run.run_day AND timestamp > coalesce(watermark, '-infinity')
        WINDOW w AS (PARTITION BY id ORDER BY timestamp, log_id))
    GROUP BY run_day, watermark)
SELECT run_day, high_watermark, unnest(alerts, recursive := true) FROM runs
