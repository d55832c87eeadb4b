"""End-to-end jobs: each reads the shop's tables and returns one report."""
