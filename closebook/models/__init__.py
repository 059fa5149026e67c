"""Statistical models fitted to the whole market."""
