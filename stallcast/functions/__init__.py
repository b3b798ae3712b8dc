"""Column and DataFrame helpers: money parsing and exact rounding, LIKE
patterns and Unicode trimming, UTC dates, positions and new ids without a
single-task window, bucketed carry-forward, and size-checked broadcasts."""
