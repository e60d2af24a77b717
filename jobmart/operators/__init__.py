"""Generic DataFrame operators, independent of the job postings domain."""
