"""Column expressions shared by all jobs. They run in the JVM; there are no Python UDFs."""
