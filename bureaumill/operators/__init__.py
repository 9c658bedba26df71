"""DataFrame transformations that parse deliveries into hits, segment tables and header tables."""
