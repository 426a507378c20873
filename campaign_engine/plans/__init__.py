"""End-to-end jobs that read inputs, chain operators and write to the given output paths."""
