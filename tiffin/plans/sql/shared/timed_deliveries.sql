-- Every delivery event with the minutes from its own time to the hand-over.
SELECT *, (floor(epoch(actualDeliveryTime)) - floor(epoch(timestamp))) / 60 AS minutes
FROM order_delivery_events
