"""End-to-end jobs that read tables from a folder, run a plan and write its output."""
