"""Machine learning models and graph analytics for trip data."""
