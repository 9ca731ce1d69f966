"""End-to-end jobs: read the stored tables, run the operators, write reports and tables."""
