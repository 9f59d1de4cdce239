WITH measures AS (SELECT column_name FROM (DESCRIBE telemetry) WHERE column_type = 'DOUBLE'),
cells AS (
    FROM (
        SELECT
            data_source_type AS origin, data_integrity_flag = 0 AS is_valid, source_reliability_score AS reliability,
            try_cast(COLUMNS(*)::VARCHAR AS DOUBLE)
        FROM telemetry
    )
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (origin, is_valid, reliability))))
)
SELECT
    origin AS data_source_type, column_name,
    count(*) AS records,
    count(*) FILTER (amount IS NULL) AS null_count,
    count(*) FILTER (amount = 0) AS zero_count,
    100 * (records - null_count) / records AS complete_pct,
    100 * avg(is_valid::INT) AS valid_pct,
    avg(reliability) AS avg_reliability
FROM cells JOIN measures USING (column_name)
GROUP BY 1, 2
