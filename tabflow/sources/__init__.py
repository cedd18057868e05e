"""Typed readers and writers for the flight, weather and airport tables."""
