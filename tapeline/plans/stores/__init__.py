"""Trade store maintenance: replay, compaction, reconciliation, repair and migration."""
