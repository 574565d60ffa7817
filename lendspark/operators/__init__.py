"""DataFrame operators over the library's tables."""
