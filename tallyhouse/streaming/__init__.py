"""Structured Streaming jobs that keep warehouse tables up to date.

Late data must never be dropped, so there are no watermarks. Each job stores its state in the tables it
maintains, and each micro-batch updates them in a single warehouse run. Results are therefore independent of
arrival order, batch boundaries and restarts.
"""
