"""Typed loading of the table exports and consistent snapshots."""
