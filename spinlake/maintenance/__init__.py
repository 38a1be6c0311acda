"""Jobs that modify published tables. Each is safe to rerun and to restart."""
