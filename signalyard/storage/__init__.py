"""Writers and table layouts for any file system that Spark supports."""
