"""Analytics on genres, authors, publishers, reviews and readers."""
