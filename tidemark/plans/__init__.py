"""End-to-end jobs: loads, refreshes and the reports built on their histories."""
