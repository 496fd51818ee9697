"""Structured Streaming jobs that keep the stored tables current.

Sources are folders that landed files arrive in, read with explicit schemas.
Handlers run per micro-batch (`foreachBatch`) and make their effects exactly
once across stops and restarts with an epoch log (see `commits`).
"""
