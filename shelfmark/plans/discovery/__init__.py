"""Feeds, lookups, searches and related books."""
