"""Machine learning jobs that train on postings to infer missing attributes of other postings."""
