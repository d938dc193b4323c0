"""DataFrame operators of the retention audit."""
