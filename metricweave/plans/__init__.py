"""End-to-end jobs built from the operators: normalizer, summer, restarts and reports."""
