SELECT *
FROM (
    SELECT log_id, id, timestamp, zone_id, site,
           2 * 6371010 * asin(sqrt(pow(sin(radians(bay_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(bay_lat))
               * pow(sin(radians(bay_lon - lon) / 2), 2))) AS metres
    FROM theft_alerts
    LEFT JOIN (
        SELECT zone_id, site, (west + east) / 2 AS bay_lon, (south + north) / 2 AS bay_lat
        FROM valid_zones
        WHERE kind = 'fuel') ON lon IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY metres, zone_id) = 1
