"""Readers and writers: raw deliveries, the managed tables and the snapshot store."""
