"""Batch and streaming readers for tables and topics."""
