"""Player, item, guild and traffic analytics, implemented as DataFrame transformations."""
