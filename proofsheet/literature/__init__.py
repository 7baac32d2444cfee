"""Search, screening and ranking of articles that may contain new measurements."""
