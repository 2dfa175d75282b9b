"""Statistical and machine learning models for weather data."""
