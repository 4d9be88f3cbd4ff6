"""DataFrame operators that clean, profile and score station data."""
