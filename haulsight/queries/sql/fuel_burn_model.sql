SELECT type, step_count,
       if(hk * hk < 0.999999 * hh * kk, (hb * kk - kb * hk) / (hh * kk - hk * hk), NULL) AS per_hour,
       if(hk * hk < 0.999999 * hh * kk, (kb * hh - hb * hk) / (hh * kk - hk * hk), NULL) AS per_km
FROM (
    SELECT type, count(*) AS step_count, sum(hours * hours) AS hh, sum(hours * km) AS hk, sum(km * km) AS kk,
           sum(hours * burn) AS hb, sum(km * burn) AS kb
    FROM burn_steps
    GROUP BY type)
