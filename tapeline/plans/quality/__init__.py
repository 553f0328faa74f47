"""Data quality checks for the feed, the topic and the serving table."""
