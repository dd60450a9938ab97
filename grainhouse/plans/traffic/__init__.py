"""Web events aggregated into activity date lists, bitmasks and monthly metric arrays."""
