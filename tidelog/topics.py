"""The log record schema and the payload schema of each topic."""

from dataclasses import dataclass

LOG_SCHEMA = "topic string, shard int, seq bigint, ts timestamp, record_key string, payload string"
LOG_COLUMNS = ("topic", "shard", "seq", "ts", "record_key", "payload")

# Deduplication key: rows that match on these columns are duplicates of the same record.
POSITION = ("topic", "shard", "seq")

# Processing order for records with the same key. The producer timestamp `ts` may be out of order.
LOG_ORDER = ("seq", "shard")

# Columns propagated to every output record from the input record that produced it.
ORIGIN_COLUMNS = ("shard", "seq", "ts")

# Order event types: UPDATED when an order is created or edited, RAISED when it is submitted.
UPDATED = "UPDATED"
RAISED = "RAISED"


@dataclass(frozen=True)
class Field:
    """A declared payload field and the column it decodes to.

    `data_type` is "string" or "bigint". A string field with `allowed` values is an enumeration.
    """

    json_name: str
    column: str
    data_type: str = "string"
    allowed: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.data_type not in ("string", "bigint"):
            raise ValueError(f"field {self.json_name} must be a string or a bigint")

    @property
    def is_integer(self) -> bool:
        return self.data_type == "bigint"


@dataclass(frozen=True)
class Topic:
    """A named log whose payloads are flat JSON objects with the given fields."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


# Topic names and payload fields shared with producers and consumers.
CUSTOMERS = Topic(
    "customer-events-v1",
    (Field("customerId", "customer_id"), Field("customerName", "customer_name")),
)
ORDERS = Topic(
    "order-events-v1",
    (
        Field("orderId", "order_id"),
        Field("eventType", "event_type", allowed=(UPDATED, RAISED)),
        Field("customerId", "customer_id"),
    ),
)
LOGINS = Topic("login-events-v1", (Field("userId", "user_id"),))
DISPLAY_ORDERS = Topic(
    "display-order-events-v1",
    (Field("orderId", "order_id"), Field("customerName", "customer_name")),
)
LOGIN_COUNTS = Topic(
    "login-count-events-v1",
    (Field("userId", "user_id"), Field("count", "login_count", "bigint")),
)

INPUT_TOPICS = (CUSTOMERS, ORDERS, LOGINS)

# The names under which the two jobs run and commit their offsets.
ORDER_JOB = "display-order-events"
LOGIN_JOB = "user-login-events"
