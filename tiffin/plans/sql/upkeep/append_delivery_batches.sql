SELECT timestamp::DATE AS event_date, count(*) AS row_count, count(DISTINCT orderId) AS order_count,
       max(actualDeliveryTime) AS last_delivery
FROM (FROM order_delivery_events UNION ALL BY NAME FROM logged_order_delivery_events)
GROUP BY ALL
