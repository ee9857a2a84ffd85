"""Declared schemas of the inputs and outputs. Nothing is inferred from data."""

from pyspark.sql import types as T

# Score rows as the message job receives them: a nullable 64-bit id and an intent -> score map.
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("epk_id", T.LongType(), True),
        T.StructField("calibrated_score_array", T.MapType(T.StringType(), T.DoubleType(), True), True),
    ]
)

# One routed item of a message.
ITEM_TYPE = T.StructType(
    [
        T.StructField("intent", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("system_name", T.StringType(), True),
    ]
)

ITEMS_TYPE = T.ArrayType(ITEM_TYPE, True)

# The message envelope: message_id, key, then data{product_intents, epk_id}, in that field order.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.IntegerType(), True),
        T.StructField("key", T.LongType(), True),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("product_intents", ITEMS_TYPE, True),
                    T.StructField("epk_id", T.LongType(), True),
                ]
            ),
            True,
        ),
    ]
)

# Routing rules: one row per (rule line, key); lower priority wins.
RULE_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType(), True),
        T.StructField("intent", T.StringType(), True),
        T.StructField("system_name", T.StringType(), True),
    ]
)

# Message id the envelope carries on every row.
DEFAULT_MESSAGE_ID = 12000

# Label given to keys no rule matches.
UNMATCHED_LABEL = ""
