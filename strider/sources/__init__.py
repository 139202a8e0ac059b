"""Reading logs and loader files; writing tables and topic-shaped records."""
