"""Column expressions for parsing, timestamps, time zones and weather readings."""
