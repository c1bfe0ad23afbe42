"""Readers and writers for raw access logs, tab-separated text, input tables and persistent tables."""
