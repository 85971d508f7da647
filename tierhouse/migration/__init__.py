"""Reconciliation of the warehouse against the legacy system it replaces."""
