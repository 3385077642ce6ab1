"""Storage readers and writers. Every root is a Hadoop-compatible path or URI."""
