"""Readers and writers: raw CSV drops, the partitioned feature table, JSON documents."""
