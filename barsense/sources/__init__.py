"""Readers and writers: landed tables, declared schemas, broker payloads and output stores."""
