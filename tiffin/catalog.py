"""Topic names and event schemas for the marketplace."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USERS = "user_created_events"
RESTAURANTS = "restaurant_created_events"
COURIERS = "delivery_partner_created_events"
MENU_ITEMS = "menu_item_created_events"
PLACED = "order_placed_events"
PREPARATIONS = "order_preparation_events"
ORDER_READY = "order_ready_events"
ASSIGNMENTS = "delivery_partner_assignment_events"
PICKUPS = "order_pickup_events"
LOCATIONS = "partner_location_events"
IN_TRANSIT = "order_in_transit_events"
STATUS_CHECKS = "delivery_status_check_events"
DELIVERIES = "order_delivery_events"
CANCELLATIONS = "order_cancellation_events"
USER_BEHAVIOUR = "user_behaviour_events"
RESTAURANT_STATUS = "restaurant_status_events"
REVIEWS = "review_events"

RATING_COLUMNS = ("foodRating", "deliveryRating", "overallRating")


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


STRING = StringType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
POINT = _record(lat=DOUBLE, lon=DOUBLE)
FLOAT_POINT = _record(lat=FLOAT, lon=FLOAT)

# Output schema of every message source. Topic, partition and offset uniquely identify a message.
MESSAGE_SCHEMA = _record(
    topic=STRING,
    partition_no=INT,
    offset_no=LONG,
    broker_time=TIMESTAMP,
    message_key=STRING,
    value=BinaryType(),
)

# JSON payload schema for each topic. Producers use inconsistent casing (restaurantID,
# restaurantId) and keys are matched exactly, so do not normalise these field names.
SCHEMAS = {
    USERS: _record(
        id=STRING,
        timestamp=TIMESTAMP,
        name=STRING,
        email=STRING,
        joinDate=LONG,
        location=POINT,
        preferences=STRING,
        dietRestrictions=STRING,
        orderFrequency=DOUBLE,
    ),
    RESTAURANTS: _record(
        id=STRING,
        timestamp=TIMESTAMP,
        host=STRING,
        name=STRING,
        currency=INT,
        phone=STRING,
        town=STRING,
        slugName=STRING,
        websiteLogoUrl=STRING,
        offline=STRING,
        location=POINT,
        cuisines=STRING,
        rating=DOUBLE,
        totalRatings=DOUBLE,
        prepTime=DOUBLE,
        minPrepTime=DOUBLE,
        avgPrepTime=DOUBLE,
        pickupEfficiency=DOUBLE,
        menuItemIds=STRING,
        capacity=INT,
    ),
    COURIERS: _record(
        id=STRING,
        timestamp=TIMESTAMP,
        name=STRING,
        joinDate=LONG,
        rating=DOUBLE,
        totalRatings=DOUBLE,
        experienceScore=DOUBLE,
        speed=DOUBLE,
        avgSpeed=DOUBLE,
        currentOrderID=STRING,
        currentLocation=POINT,
        status=STRING,
    ),
    MENU_ITEMS: _record(
        id=STRING,
        timestamp=TIMESTAMP,
        restaurantID=STRING,
        name=STRING,
        description=STRING,
        price=DOUBLE,
        prepTime=DOUBLE,
        category=STRING,
        type=STRING,
        popularity=DOUBLE,
        prepComplexity=DOUBLE,
        ingredients=STRING,
        isDiscountEligible=BOOLEAN,
    ),
    PLACED: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        orderId=STRING,
        itemIds=STRING,
        totalAmount=DOUBLE,
        orderPlacedAt=LONG,
        customerId=STRING,
        restaurantId=STRING,
        deliveryPartnerID=STRING,
        deliveryCost=DOUBLE,
        paymentMethod=STRING,
        deliveryAddress=POINT,
        reviewGenerated=BOOLEAN,
    ),
    PREPARATIONS: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        restaurantId=STRING,
        orderId=STRING,
        status=STRING,
        prepStartTime=TIMESTAMP,
    ),
    ORDER_READY: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        restaurantId=STRING,
        orderId=STRING,
        status=STRING,
        pickupTime=TIMESTAMP,
    ),
    ASSIGNMENTS: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        restaurantId=STRING,
        deliveryPartnerId=STRING,
        orderId=STRING,
        status=STRING,
        estimatedPickupTime=TIMESTAMP,
    ),
    PICKUPS: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        restaurantId=STRING,
        deliveryPartnerId=STRING,
        orderId=STRING,
        status=STRING,
        pickupTime=TIMESTAMP,
        estimatedDeliveryTime=TIMESTAMP,
    ),
    LOCATIONS: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        partnerId=STRING,
        orderId=STRING,
        newLocation=FLOAT_POINT,
        currentOrder=STRING,
        status=STRING,
        updateTime=TIMESTAMP,
        speed=FLOAT,
    ),
    IN_TRANSIT: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        orderId=STRING,
        deliveryPartnerId=STRING,
        restaurantId=STRING,
        customerId=STRING,
        currentLocation=FLOAT_POINT,
        estimatedDeliveryTime=TIMESTAMP,
        pickupTime=TIMESTAMP,
        status=STRING,
    ),
    STATUS_CHECKS: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        userId=STRING,
        restaurantId=STRING,
        deliveryPartnerId=STRING,
        orderId=STRING,
        status=STRING,
        estimatedDeliveryTime=TIMESTAMP,
        current_location=FLOAT_POINT,
        nextCheckTime=TIMESTAMP,
    ),
    DELIVERIES: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        restaurantId=STRING,
        deliveryPartnerId=STRING,
        userId=STRING,
        orderId=STRING,
        status=STRING,
        estimatedDeliveryTime=TIMESTAMP,
        actualDeliveryTime=TIMESTAMP,
    ),
    CANCELLATIONS: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        restaurantId=STRING,
        userId=STRING,
        orderId=STRING,
        status=STRING,
        cancellationTime=TIMESTAMP,
    ),
    USER_BEHAVIOUR: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        userId=STRING,
        orderFrequency=FLOAT,
        lastOrderTime=TIMESTAMP,
    ),
    RESTAURANT_STATUS: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        restaurantId=STRING,
        capacity=INT,
        prepTime=FLOAT,
    ),
    REVIEWS: _record(
        timestamp=TIMESTAMP,
        eventType=STRING,
        reviewId=STRING,
        orderId=STRING,
        customerId=STRING,
        restaurantId=STRING,
        deliveryPartnerId=STRING,
        foodRating=FLOAT,
        deliveryRating=FLOAT,
        overallRating=FLOAT,
        comment=STRING,
        createdAt=TIMESTAMP,
        orderTotal=FLOAT,
        deliveryTime=INT,
    ),
}

TOPICS = tuple(SCHEMAS)

# Required ID column per topic. Enforced during validation, since decoding is permissive.
REQUIRED_ID_COLUMNS = {
    USERS: "id",
    RESTAURANTS: "id",
    COURIERS: "id",
    MENU_ITEMS: "id",
    PLACED: "orderId",
}


def get_schema(topic: str) -> StructType:
    """Return the declared schema for a topic."""
    if topic not in SCHEMAS:
        raise ValueError(
            f"unknown topic {topic!r}; the catalog has: {', '.join(TOPICS)}"
        )
    return SCHEMAS[topic]
