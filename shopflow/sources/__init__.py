"""Readers and writers: the event log, the raw lake, metric tables and the point store."""
