"""Structured Streaming jobs over arriving form responses.

Each micro-batch is appended to a batch log through ``foreachBatch``.  A batch
is written to its own folder and made visible by a commit marker named after
the batch id, and a batch whose marker exists is skipped, so a batch replayed
after a restart is applied exactly once.  Tables that must reflect replaced
responses (the vote table, the leaderboard) are read by merging the log on
read: the latest version of each response wins.
"""
