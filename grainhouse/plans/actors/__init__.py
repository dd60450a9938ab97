"""Film credits modelled as a cumulative actor dimension and its SCD2 history."""
