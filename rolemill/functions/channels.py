"""Expressions that resolve the channel and profile of a request or command."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolemill.rules import AGENT, DEFAULT_PROFILE_ID

# Null-safe SQL predicate for the agent channel. Any other channel is treated as web.
IS_AGENT_CHANNEL = f"(channel <=> '{AGENT.name}')"


def effective_profile_id() -> Column:
    """Return `profile_id`, using the default if it is null or, on the web channel, below 1."""
    is_missing = f"profile_id IS NULL OR (profile_id < 1 AND NOT {IS_AGENT_CHANNEL})"
    return F.expr(f"if({is_missing}, {DEFAULT_PROFILE_ID}, profile_id) AS profile_id")
