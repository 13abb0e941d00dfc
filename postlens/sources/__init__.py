"""Readers and writers: tables, raw statuses, topic messages, corpus, reports, JDBC."""
