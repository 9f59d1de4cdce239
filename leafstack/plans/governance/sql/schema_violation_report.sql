WITH messages AS (SELECT message_id, try_cast(payload AS JSON) AS doc FROM raw_messages WHERE topic = 'telemetry.full'),
rules(field_name, kind, pattern, choices, low, high) AS (
    VALUES
        ('timestamp', 'text', NULL, NULL, NULL, NULL),
        ('farm_id', 'text', 'FARM-[A-Z]+-[0-9]+', NULL, NULL, NULL),
        ('sensor_hardware_id', 'text', '[A-Z0-9-]+', NULL, NULL, NULL),
        ('data_source_type', 'text', NULL, ['"IoT"', '"API"', '"ML"', '"Lab"'], NULL, NULL),
        ('quality_grade_prediction', NULL, NULL, ['"Premium"', '"Standard"', '"Rejet"'], NULL, NULL),
        ('data_integrity_flag', NULL, NULL, ['0', '1', '2'], NULL, NULL),
        ('level_index', 'whole', NULL, NULL, 1, 10),
        ('air_temp_internal', 'number', NULL, NULL, -10, 60),
        ('air_humidity', 'number', NULL, NULL, 0, 100),
        ('co2_level_ambient', 'whole', NULL, NULL, 200, 5000),
        ('light_intensity_ppfd', 'number', NULL, NULL, 0, 2000),
        ('nutrient_solution_ec', 'number', NULL, NULL, 0, 5),
        ('water_ph', 'number', NULL, NULL, 3, 10),
        ('health_score', 'number', NULL, NULL, 0, 1)
),
checked AS (
    SELECT
        message_id, field_name, doc ->> field_name AS written, json_type(doc, field_name) AS found,
        if(found IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(written AS DOUBLE), NULL) AS amount,
        CASE WHEN written IS NULL THEN if(kind = 'text', 'REQUIRED', NULL)
             WHEN kind = 'text' AND found != 'VARCHAR' THEN 'TYPE'
             WHEN kind IN ('number', 'whole') AND amount IS NULL OR kind = 'whole' AND amount % 1 != 0 THEN 'TYPE'
             WHEN field_name = 'timestamp' AND try_cast(written AS TIMESTAMPTZ) IS NULL THEN 'FORMAT'
             WHEN NOT regexp_full_match(written, pattern) THEN 'FORMAT'
             WHEN NOT list_contains(choices, (doc -> field_name)::VARCHAR) THEN 'ENUM'
             WHEN amount NOT BETWEEN low AND high THEN 'RANGE'
        END AS rule_name
    FROM messages, rules
    WHERE json_type(doc) = 'OBJECT'
)
SELECT message_id, field_name, rule_name FROM checked WHERE rule_name IS NOT NULL
UNION ALL
SELECT message_id, 'payload', 'TYPE' FROM messages WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
