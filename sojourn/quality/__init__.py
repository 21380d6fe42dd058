"""Data quality checks for the source, replica and marts. Checks never modify their input."""
