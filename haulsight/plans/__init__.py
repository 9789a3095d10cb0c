"""Batch reports and loads over the reading log, the raw messages and the machine register."""
