"""DataFrame-to-DataFrame operators: enrichment, zones, proximity, scoring, views."""
