"""Pipeline stages: the build logic and dependencies of each table in the lake."""
