"""Input readers with declared schemas, and atomic output writers."""
