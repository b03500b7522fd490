"""Reports and batch jobs, composed from the operators and sources."""
