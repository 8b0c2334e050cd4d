"""End-to-end jobs and reports, each composed from the operators."""
