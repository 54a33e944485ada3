"""Rooms and their data. Each room is a measurement session with one sensor and one camera."""
