"""Readers and writers for tables with declared schemas, crawled pages, CSV exports and published outputs."""
