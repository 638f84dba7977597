"""Read WARC web archives (ISO 28500) and resolve "not modified" revisit records to full responses."""
