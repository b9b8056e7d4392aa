"""DataFrame-to-DataFrame steps of the word-count, rank and clustering jobs."""
