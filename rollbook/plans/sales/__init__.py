"""Sales report built from the ten order database tables, with related analyses and data quality checks."""
