"""The Structured Streaming jobs.

Each ``start_...`` function takes a warehouse and a stream and returns the running query. Without
an ``interval`` it processes all available data and stops; with one, such as ``"5 minutes"``, it
keeps running. When restarted on the same warehouse, a job resumes from its checkpoint.
"""
