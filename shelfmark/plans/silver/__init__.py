"""Transform Bronze envelopes into typed, cleaned and deduplicated tables."""
