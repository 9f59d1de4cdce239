WITH verdicts AS (
    SELECT
        try_cast(payload AS JSON) AS doc, doc ->> 'module_id' AS module_id,
        (doc -> 'is_valid')::VARCHAR IS NOT DISTINCT FROM 'true' AS is_valid
    FROM raw_messages
    WHERE topic = 'module.corrections' AND module_id != ''
),
modules AS (
    SELECT module_id, count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (NOT is_valid) AS invalid_count
    FROM verdicts GROUP BY 1
),
violated AS (
    SELECT module_id, violation ->> 'parameter' AS parameter, list(violation ->> 'type') AS kinds
    FROM (SELECT module_id, unnest(doc -> '$.violations[*]') AS violation FROM verdicts WHERE NOT is_valid)
    WHERE parameter IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    module_id, parameter, valid_count, invalid_count,
    valid_count / (valid_count + invalid_count) AS reliability,
    coalesce(len(kinds), 0) AS violations,
    CASE WHEN reliability >= 0.7 OR violations < 3 THEN NULL
         WHEN 'MIN_PHASE_VIOLATION' IN kinds THEN 1.05
         WHEN 'MAX_PHASE_VIOLATION' IN kinds THEN 0.95
         WHEN 'STAT_OUTLIER' IN kinds THEN 0.98
    END::DOUBLE AS adjustment
FROM modules LEFT JOIN violated USING (module_id)
