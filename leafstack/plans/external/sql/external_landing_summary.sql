SELECT
    fetched_at::DATE AS run_date, coalesce(category, 'unknown') AS category,
    count(*) AS fetches,
    count(*) FILTER (success) AS successful,
    fetches - successful AS failed,
    100 * successful / fetches AS success_rate_pct,
    coalesce(sum(duration_seconds), 0) AS total_seconds,
    list_sort(list_distinct(list(if(success, NULL, source_name)))) AS failed_sources
FROM external_fetches
GROUP BY 1, 2
