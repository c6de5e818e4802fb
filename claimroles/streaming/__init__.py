"""Structured Streaming jobs that keep tables up to date as extract files arrive.

Late data is always accepted, so there are no watermarks. Every sink is an idempotent upsert into a
``KeyedTable``, so replaying a batch after a restart leaves the table unchanged.
"""
