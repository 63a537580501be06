"""DataFrame transformations that take their key columns as arguments."""
