WITH revised AS (
    FROM weather_history
    QUALIFY row_number() OVER (PARTITION BY location_id, observed_at ORDER BY ingested_at DESC, observation_id DESC) = 1
),
farms AS (
    SELECT farm_id, radians(latitude) AS north, radians(longitude) AS east
    FROM sensors
    WHERE farm_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY sensor_id) = 1
),
distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(
        pow(sin((radians(latitude) - north) / 2), 2)
        + cos(north) * cos(radians(latitude)) * pow(sin((radians(longitude) - east) / 2), 2))) AS km,
        api_source = 'STATION' AND km <= 50 AS regional
    FROM farms, revised
    WHERE temp_c BETWEEN -50 AND 60
),
estimates AS (
    SELECT
        farm_id, observed_at,
        first(temp_c ORDER BY km, location_id) FILTER (regional AND km <= 25) AS closest,
        sum(temp_c / nullif(km, 0)) FILTER (regional) / sum(1 / nullif(km, 0)) FILTER (regional) AS blend,
        count(*) FILTER (regional) AS stations,
        first(temp_c ORDER BY km, location_id) FILTER (api_source = 'GRID') AS gridded
    FROM distances
    GROUP BY 1, 2
)
SELECT
    farm_id, observed_at,
    CASE WHEN closest IS NOT NULL THEN 'NEAREST' WHEN stations > 0 THEN 'BLEND' ELSE 'GRID' END AS method,
    if(method = 'BLEND', stations, 1) AS sources,
    coalesce(closest, blend, gridded) AS temp_c
FROM estimates
WHERE temp_c IS NOT NULL
