"""Reports and stored tables derived from apprenticeship records."""
