SELECT id, timestamp AS minute_at, lon, lat, false AS interpolated
FROM track_steps
WHERE epoch_us(timestamp) % 60000000 = 0
UNION ALL
SELECT id, minute_at, unwrapped - if(abs(unwrapped) > 180, 360 * sign(unwrapped), 0), lat0 + (lat - lat0) * share, true
FROM (
    SELECT *,
           (epoch_us(minute_at) - epoch_us(previous_at)) / (epoch_us(timestamp) - epoch_us(previous_at)) AS share,
           lon0 + (lon - lon0 - if(abs(lon - lon0) > 180, 360 * sign(lon - lon0), 0)) * share AS unwrapped
    FROM (
        SELECT *, time_bucket(INTERVAL 1 MINUTE, previous_at) + to_minutes(unnest([1, 2, 3, 4, 5])) AS minute_at
        FROM track_steps
        WHERE timestamp <= previous_at + INTERVAL 300 SECOND)
    WHERE minute_at < timestamp)
