"""Map game API request paths to event types and route arguments."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substr, substring_index, when

DEFAULT_EVENT_TYPE = "default"
PURCHASE_SWORD = "purchase_sword"
PURCHASE_SHIELD = "purchase_shield"
JOIN_GUILD = "join_guild"
LEAVE_GUILD = "leave_guild"

# Path prefix to event type, for routes that take an item or guild name.
NAMED_ROUTES = {
    "/purchase_a_sword/": PURCHASE_SWORD,
    "/purchase_a_shield/": PURCHASE_SHIELD,
    "/join_guild/": JOIN_GUILD,
    "/leave_guild/": LEAVE_GUILD,
}

# Price list category for each purchase event type.
ITEM_CATEGORIES = {PURCHASE_SWORD: "sword", PURCHASE_SHIELD: "shield"}


def _is_named_route(path: Column, prefix: str) -> Column:
    return (
        path.startswith(prefix)
        & (path != prefix)
        & ~substr(path, lit(len(prefix) + 1)).contains("/")
    )


def matches_route(path: Column, *event_types: str) -> Column:
    """Check whether a path is the route prefix of one of ``event_types`` followed by a name without a slash."""
    prefixes = [
        prefix
        for prefix, event_type in NAMED_ROUTES.items()
        if event_type in event_types
    ]
    # The first predicate is logically redundant, but it can be pushed down to Parquet to skip row groups.
    return reduce(or_, map(path.startswith, prefixes)) & reduce(
        or_, (_is_named_route(path, prefix) for prefix in prefixes)
    )


def get_route_event_type(path: Column) -> Column:
    """Return a path's event type, or null if the full path does not match a route exactly."""
    event_type = when(path == "/", DEFAULT_EVENT_TYPE)
    for prefix, route_event_type in NAMED_ROUTES.items():
        event_type = event_type.when(_is_named_route(path, prefix), route_event_type)
    return event_type


def extract_route_argument(path: Column, event_type: Column) -> Column:
    """Extract the raw item or guild name from a path, given its :func:`get_route_event_type`; null if it has none."""
    return when(event_type != DEFAULT_EVENT_TYPE, substring_index(path, "/", -1))


def get_item_category(event_type: Column) -> Column:
    """Return the price list category for an event type, or null for non-purchase events."""
    return coalesce(
        *(
            when(event_type == purchase_type, category)
            for purchase_type, category in ITEM_CATEGORIES.items()
        )
    )
