"""DataFrame transformations, each processing all players in a single query plan."""
