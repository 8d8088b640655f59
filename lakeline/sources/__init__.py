"""Sources: the source registry and readers for each source type."""
