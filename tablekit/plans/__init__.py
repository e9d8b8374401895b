"""End-to-end jobs: each reads the tables it needs and returns or saves a result."""
