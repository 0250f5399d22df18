"""Readers and writers: registry tables, landing listings, remote fetches and snapshots."""
