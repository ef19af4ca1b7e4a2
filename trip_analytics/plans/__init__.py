"""The analyses: one function per report, from curated trips to a result."""
