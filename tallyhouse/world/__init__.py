"""World domain: batch queries on country data."""
