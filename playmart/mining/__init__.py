"""Co-occurrence, similarity and graph mining across sessions, listeners and artists."""
