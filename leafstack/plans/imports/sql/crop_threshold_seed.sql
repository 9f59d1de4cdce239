WITH configs AS (
    SELECT try_cast(file_text AS JSON) AS doc, doc ->> 'crop' AS crop
    FROM landing_files
    WHERE folder = 'crop_config' AND crop IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crop ORDER BY landed_at DESC, file_id DESC) = 1
),
ranges AS (
    SELECT
        crop, parameter,
        try_cast(doc -> 'optimal_ranges' -> parameter ->> 'min' AS DOUBLE) AS low,
        try_cast(doc -> 'optimal_ranges' -> parameter ->> 'max' AS DOUBLE) AS high
    FROM (SELECT *, unnest(json_keys(doc, 'optimal_ranges')) AS parameter FROM configs)
),
stages AS (SELECT *, unnest(json_keys(doc, 'nutrition')) AS stage FROM configs),
doses AS (
    SELECT crop, stage, element, try_cast(doc -> 'nutrition' -> stage ->> element AS DOUBLE) AS ppm
    FROM (SELECT *, unnest(json_keys(doc -> 'nutrition' -> stage)) AS element FROM stages)
)
SELECT
    crop, 'NUTRIENT' AS kind, stage, upper(element) AS parameter,
    ppm AS target_ppm, 0.8 * ppm AS optimal_min, 1.2 * ppm AS optimal_max
FROM doses WHERE element != 'ec_target' AND ppm IS NOT NULL
UNION ALL BY NAME
SELECT
    crop, 'RANGE' AS kind, 'all' AS stage, parameter, low AS optimal_min, high AS optimal_max,
    0.9 * low AS warning_min, 1.1 * high AS warning_max, 0.8 * low AS critical_min, 1.2 * high AS critical_max
FROM ranges WHERE low IS NOT NULL AND high IS NOT NULL
