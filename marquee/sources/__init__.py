"""Dump readers, table sinks and the load job."""
