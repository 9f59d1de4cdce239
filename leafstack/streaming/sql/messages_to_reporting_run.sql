WITH facts AS (
    SELECT
        message_id, received_at,
        coalesce(try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ), received_at) AS event_ts,
        coalesce(doc ->> 'farm_id', '') AS farm_id,
        coalesce(doc ->> 'parcel_id', '') AS parcel_id,
        coalesce(doc ->> 'rack_id', '') AS rack_id,
        coalesce(doc ->> 'spectral_recipe_id', '') AS spectral_recipe_id,
        coalesce(trunc(try_cast(doc ->> 'level_index' AS DOUBLE)), 1) AS level_index,
        coalesce(trunc(try_cast(doc ->> 'data_integrity_flag' AS DOUBLE)), 0) AS flag,
        list_transform(
            doc ->> ['light_dli_accumulated', 'vapor_pressure_deficit', 'co2_level_ambient', 'fresh_biomass_est',
                'relative_growth_rate', 'chlorophyll_index_spad', 'light_intensity_ppfd', 'net_assimilation_rate',
                'health_score', 'tip_burn_risk'],
            lambda written: coalesce(try_cast(written AS DOUBLE), 0)) AS measures
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM raw_messages WHERE topic = 'telemetry.full')
    WHERE json_type(doc) = 'OBJECT'
),
survivors AS (
    SELECT *, count(*) OVER same_report AS versions
    FROM facts
    WINDOW same_report AS (PARTITION BY farm_id, parcel_id, rack_id, level_index, event_ts)
    QUALIFY row_number() OVER (same_report ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT
    date_trunc('hour', event_ts) AS hour_start, farm_id, rack_id, spectral_recipe_id,
    avg(measures[1]) AS avg_dli, avg(measures[2]) AS avg_vpd, avg(trunc(measures[3])) AS avg_co2,
    avg(measures[4]) AS biomass_est_g, avg(measures[5]) AS rgr, avg(measures[6]) AS chlorophyll_index,
    nullif(corr(measures[7], measures[8]), 'NaN') AS efficiency_correlation,
    avg(measures[9]) AS health_score_avg, max(measures[10]) AS max_stress_risk,
    count(*) AS reports, sum(versions)::BIGINT AS messages
FROM survivors
WHERE flag = 0
GROUP BY ALL
