"""Route per-entity intent scores to target systems and export nested messages with Spark.

The library turns score maps (``epk_id``, ``{intent: score}``) into routed items, labels every
intent from a rule table, regroups the items per entity and wraps them in a message envelope.
Everything is expressed with DataFrame and Spark SQL operators so Catalyst plans the work.
"""

from scoreroute.schemas import ITEM_TYPE, MESSAGE_SCHEMA, SCORE_SCHEMA

__all__ = ["ITEM_TYPE", "MESSAGE_SCHEMA", "SCORE_SCHEMA"]
