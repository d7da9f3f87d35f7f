"""End-to-end jobs and runs of each job over a folder of tables."""
