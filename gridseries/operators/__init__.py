"""DataFrame transformations that write only to scratch tables."""
