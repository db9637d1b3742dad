"""Schemas of the log envelope and of the records carried in it."""

from __future__ import annotations

ENVELOPE_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
)
ENVELOPE = ENVELOPE_DDL
RECORD_ID = ("topic", "partition", "offset")

ORDER_FIELDS = (
    "orderId",
    "locationId",
    "finalAmount",
    "orderType",
    "orderLineItems",
    "orderedDateTime",
)
LINE_ITEM_FIELDS = ("item", "count", "amount")
ORDER_TYPES = ("GENERAL", "RESTAURANT")

LINE_ITEM_DDL = "struct<item:string,count:int,amount:decimal(18,2)>"
ORDER_DDL = (
    "orderId int, locationId string, finalAmount decimal(18,2), orderType string, "
    f"orderLineItems array<{LINE_ITEM_DDL}>, orderedDateTime timestamp_ntz"
)

ADDRESS_FIELDS = ("addressLine1", "addressLine2", "city", "state", "zip")
STORE_DDL = (
    "locationId string, address struct<addressLine1:string,addressLine2:string,city:string,"
    "state:string,zip:string>, contactNum string"
)
GREETING_DDL = "message string, timeStamp timestamp_ntz"

# Topic names used by the orders application and its exercises.
ORDERS_TOPIC = "orders"
STORES_TOPIC = "stores"
GENERAL_ORDERS_TOPIC = "general_orders"
RESTAURANT_ORDERS_TOPIC = "restaurant_orders"
GREETING_TOPICS = ("greetings", "greetings_spanish")
GREETINGS_UPPERCASE_TOPIC = "greetings_uppercase"
ABBREVIATIONS_TOPIC = "alphabet_abbreviations"
DESCRIPTIONS_TOPIC = "alphabet_descriptions"
WORDS_TOPIC = "words"

# Result queries name an order type by its topic.
TYPE_BY_TOPIC = {GENERAL_ORDERS_TOPIC: "GENERAL", RESTAURANT_ORDERS_TOPIC: "RESTAURANT"}


def order_type_for(topic_name: str) -> str:
    """Order type selected by a result query's ``{type}`` parameter."""
    try:
        return TYPE_BY_TOPIC[topic_name]
    except KeyError:
        raise ValueError(
            f"unknown order type {topic_name!r}; expected one of {sorted(TYPE_BY_TOPIC)}"
        ) from None
