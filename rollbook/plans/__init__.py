"""Jobs and reports built from sources and operators."""
