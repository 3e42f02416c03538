"""Read raw tables and landed files, and write datasets to any file system that Spark supports."""
