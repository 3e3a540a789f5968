"""DataFrame -> DataFrame operators: enrichment, summaries and analytics."""
