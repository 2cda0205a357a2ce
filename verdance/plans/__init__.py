"""End-to-end jobs that chain the operators and persist their results. All jobs are safe to rerun."""
