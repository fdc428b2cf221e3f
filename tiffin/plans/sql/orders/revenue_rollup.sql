WITH spread AS (
    SELECT customerId, totalAmount,
           unnest([
               strftime(timestamp, '%Y-%m-%d'), strftime(timestamp, '%Y-%m'),
               strftime(timestamp, '%Y'), 'all'
           ]) AS period,
           coalesce(nullif(translate(trim(paymentMethod, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS payment
    FROM order_placed_events
)
SELECT period, payment, count(*) AS order_count, count(DISTINCT customerId) AS customer_count,
       round(coalesce(sum(totalAmount) FILTER (isfinite(totalAmount)), 0), 2) AS revenue
FROM spread
WHERE period IS NOT NULL
GROUP BY period, ROLLUP (payment)
