"""Sources and sinks: crawl inputs, daily CSV extracts and warehouse storage."""
