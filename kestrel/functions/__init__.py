"""Column expressions shared by the operators: tokens, log fields, time buckets, message text."""
