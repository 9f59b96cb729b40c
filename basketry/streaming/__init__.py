"""Structured Streaming jobs: basket files as they arrive and the receipt feed.

Every job checkpoints its progress in the given checkpoint folder and writes
each micro-batch idempotently (a replayed batch overwrites its own output), so
a restart after a stop neither loses nor repeats input.
"""
