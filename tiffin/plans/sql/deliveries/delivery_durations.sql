SELECT orderId, timestamp, actualDeliveryTime, minutes AS delivery_time FROM timed_deliveries
