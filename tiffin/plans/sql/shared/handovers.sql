-- Each order's earliest estimated and actual delivery.
SELECT orderId, min(estimatedDeliveryTime) AS promised_at, min(actualDeliveryTime) AS delivered_at
FROM order_delivery_events
WHERE orderId IS NOT NULL
GROUP BY orderId
