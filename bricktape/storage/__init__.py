"""Table storage with atomic commits, so an interrupted job never exposes a partial write."""
