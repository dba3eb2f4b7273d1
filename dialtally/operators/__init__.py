"""Stateless DataFrame transforms. The current time is passed in as an argument."""
