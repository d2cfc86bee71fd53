"""Read raw inputs and manage stored tables on any file system Spark supports."""
