SELECT
    farm_id, rack_id, level_index,
    try_cast(regexp_extract(position_x_y, 'X(\d+)', 1) AS INT) AS pos_x,
    try_cast(regexp_extract(position_x_y, 'Y(\d+)', 1) AS INT) AS pos_y,
    arg_max(health_score, (event_ts, record_id)) AS latest_health,
    arg_max(species_variety, (event_ts, record_id)) AS variety,
    max(event_ts) AS last_update
FROM telemetry
GROUP BY ALL
