"""Storage for intermediate and output tables on any Hadoop-compatible file system."""
