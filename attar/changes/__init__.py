"""Bulk change jobs: form posts in a command table applied as set-based Spark jobs.

Every job gives the same tables and per-post outcomes as applying its posts
one at a time in seq order; it returns a new Shop and an outcomes DataFrame.
"""
