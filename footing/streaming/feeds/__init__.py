"""Record-level streaming jobs on the feeds: monitoring, archiving, routing and deduplication."""
