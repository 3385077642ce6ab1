"""Metrics for the dashboard's overview, explorer, ratings and reviews pages."""
