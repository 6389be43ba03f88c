"""Read exports, write clean tables and materialize intermediate results on shared storage."""
