"""Jobs that chain operators and write tables. Every job is safe to rerun."""
