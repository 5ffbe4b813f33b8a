"""Feature tables for rent model training and inference."""
