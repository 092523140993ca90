"""End-to-end jobs that read a source and persist their tables and progress in an output folder."""
