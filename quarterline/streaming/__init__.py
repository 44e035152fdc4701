"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each job takes a stream and a `Warehouse` and returns a ready-to-start writer that checkpoints to
the warehouse. All writes are idempotent, so replaying a micro-batch has no effect. No job drops
late data unless configured to.
"""
