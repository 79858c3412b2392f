"""Declared schemas of the feeds, for stream readers and text parsers."""

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_TYPES = {"string": StringType, "int": IntegerType, "long": LongType, "double": DoubleType,
          "boolean": BooleanType, "date": DateType, "timestamp": TimestampType}


def table(base: StructType | None = None, **columns: str) -> StructType:
    """A schema of ``base``'s columns followed by ``columns``, given as name and type."""
    added = [StructField(name, _TYPES[kind]()) for name, kind in columns.items()]
    return StructType((base.fields if base else []) + added)


CARD_TXNS = _schema(("feed_offset", LongType()), ("txn_id", StringType()), ("txn_time", StringType()),
                    ("city", StringType()), ("customer_id", StringType()), ("account", StringType()),
                    ("card_id", StringType()), ("amount", IntegerType()), ("received_at", TimestampType()))

SITE_VISITS = _schema(("user_id", StringType()), ("network", StringType()), ("ip", StringType()),
                      ("country", StringType()), ("website", StringType()), ("time_spent", LongType()),
                      ("event_time", TimestampType()))

VISIT_FEED = table(feed_offset="long", user_id="string", country="string", website="string", time_spent="long",
                   event_time="timestamp", received_at="timestamp")

SENSOR_READINGS = _schema(("arrival_seq", LongType()), ("sensor_id", LongType()), ("epoch_ms", LongType()),
                          ("value", IntegerType()))

PROFIT_LOG = _schema(("seq", LongType()), ("sale_date", StringType()), ("month", StringType()),
                     ("category", StringType()), ("product", StringType()), ("profit", IntegerType()),
                     ("arrived_at", TimestampType()))

TEXT_FEED = _schema(("feed_offset", LongType()), ("topic", StringType()), ("partition_no", IntegerType()),
                    ("published_at", TimestampType()), ("value", StringType()))

# A message log as a Kafka source delivers it: payload as bytes plus its position.
MESSAGE_LOG = _schema(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                      ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()))

STAFF_ROSTER = _schema(("seq", LongType()), ("employee_id", StringType()), ("name", StringType()),
                       ("role", StringType()), ("department", StringType()), ("department_code", StringType()),
                       ("arrived_at", TimestampType()))

FLAGGED_CUSTOMERS = _schema(("customer_id", StringType()), ("account", StringType()),
                            ("listed_at", TimestampType()))

LOST_CARDS = _schema(("card_id", StringType()), ("reported_at", StringType()), ("holder_name", StringType()),
                     ("status", StringType()))

STAFF_EXCLUSIONS = _schema(("employee_id", StringType()), ("name", StringType()), ("role", StringType()),
                           ("department", StringType()), ("department_code", StringType()),
                           ("listed_at", TimestampType()))
