"""Declarative report layouts: field positions and how each profile parses them."""
