"""DataFrame transformations. Those that take `keys` work at both state and county level."""
