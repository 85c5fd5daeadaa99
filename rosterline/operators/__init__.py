"""DataFrame transformations that work with any schema."""
