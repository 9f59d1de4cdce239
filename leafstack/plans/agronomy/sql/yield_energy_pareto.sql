WITH batches AS (
    FROM (SELECT batch_id, avg(actual_yield_g) AS yield_g FROM harvests GROUP BY 1)
    JOIN (
        SELECT batch_id, avg(energy_footprint_hourly) AS energy_kwh
        FROM telemetry WHERE data_integrity_flag = 0 GROUP BY 1
    ) USING (batch_id)
    WHERE yield_g IS NOT NULL AND energy_kwh IS NOT NULL
),
rounded AS (SELECT *, round(yield_g, 9) AS y, round(energy_kwh, 9) AS e FROM batches)
SELECT
    batch_id, yield_g, energy_kwh,
    NOT EXISTS (
        FROM rounded AS other
        WHERE other.y >= batch.y AND other.e <= batch.e AND (other.y > batch.y OR other.e < batch.e)
    ) AS on_frontier
FROM rounded AS batch
