"""DataFrame -> DataFrame operators: taps, seating, roster, splits, metrics."""
