"""Batch jobs that write or maintain tables and message directories."""
