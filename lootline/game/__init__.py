"""The rules of the game, applied to the request log: routes, prices, guild counters and events."""
