WITH unread AS (
    FROM logged_partner_location_events
    QUALIFY coalesce(
        offset_no > max(offset_no) FILTER (broker_time < TIMESTAMPTZ '2025-01-01 00:00:00+00')
            OVER (PARTITION BY partition_no),
        true)
)
SELECT year, month, day, hour, count(*) AS row_count, count(DISTINCT partnerId) AS partner_count
FROM unread
GROUP BY ALL
