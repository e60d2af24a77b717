"""Spark jobs that transform scraped job postings into a validated relational model and a star schema."""
