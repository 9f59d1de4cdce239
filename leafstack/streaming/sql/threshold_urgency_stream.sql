WITH checked AS (
    SELECT
        record_id, air_temp_internal,
        if(nullif(nutrient_n_total, 0) < 100, ['N_LOW'], [])
            || if(nutrient_n_total > 200, ['N_HIGH'], [])
            || if(air_temp_internal > 28, ['HEAT'], []) AS alert_codes
    FROM telemetry
)
SELECT
    record_id,
    if(alert_codes = [], 'NORMAL', 'ACTIVE') AS alert_status,
    alert_codes,
    least(100, coalesce(list_sum([MAP {'N_LOW': 50, 'N_HIGH': 20, 'HEAT': 80}[code] FOR code IN alert_codes]), 0))::INT
        AS urgency,
    coalesce(air_temp_internal > 30, false) AS overheat
FROM checked
