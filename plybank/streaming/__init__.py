"""Streaming jobs that incrementally update tables as new files arrive in a data directory.

Each job takes `(inbox, warehouse)`, processes any new files, and returns. Checkpoints are stored
under the warehouse, so the next run resumes without losing or duplicating rows, even after a
crash. No job applies an event-time watermark, as an initial pull includes games from years ago.
"""
