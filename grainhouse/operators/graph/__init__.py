"""Property graphs and algorithms over *memberships*: distinct, non-null pairs of `member` and `group`."""
