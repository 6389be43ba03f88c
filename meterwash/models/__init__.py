"""Models trained on clean records. Each is a set of aggregate tables, so it scales like a reporting query."""
