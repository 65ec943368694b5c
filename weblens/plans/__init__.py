"""Query-level jobs: each function takes a session and the folder holding the
landed tables, and returns the query's DataFrame without running an action
(unless the job's purpose is to write, in which case it writes and returns
what it wrote, read back)."""
