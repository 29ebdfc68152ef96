"""Readers that turn stored tables and captured payloads into typed DataFrames."""
