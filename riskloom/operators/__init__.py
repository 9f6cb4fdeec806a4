"""Table-level operators: features, profile, segments, trends, reports, scoring and stress."""
