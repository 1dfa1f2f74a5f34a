"""Schema definitions, input readers and the tables that the jobs maintain on shared storage."""
