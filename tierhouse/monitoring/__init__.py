"""Monitoring reports on load volumes, late-arriving data and storage."""
