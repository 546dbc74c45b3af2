"""Reading and writing logs and account tables, and the wire codecs."""
