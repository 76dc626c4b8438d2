"""Readers and writers: raw feeds, reference tables, report bundles and versioned stored tables."""
