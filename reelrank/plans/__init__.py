"""End-to-end jobs that connect operators and models to their inputs and outputs."""
