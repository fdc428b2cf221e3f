WITH activity AS (
    SELECT customerId, date_trunc('week', timestamp)::DATE AS monday,
           min(monday) OVER (PARTITION BY customerId) AS cohort_week
    FROM order_placed_events
    WHERE customerId IS NOT NULL AND timestamp IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customerId) AS cohort_size FROM activity GROUP BY cohort_week
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT customerId) AS active_count, cohort_size,
       active_count / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
