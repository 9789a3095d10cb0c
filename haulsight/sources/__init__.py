"""Readers for input tables and message streams, and output tables written by jobs."""
