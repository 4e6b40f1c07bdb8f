"""Structured Streaming forms of the jobs.

Streams read the rating topic from its earliest offset, validate and type
each message without state, put an event-time watermark behind the latest
rating and keep window state in the checkpoint.  Redelivered messages are
dropped by deduplicating on (partition, offset, window): that state lives
exactly as long as the window it protects, and a copy arriving after its
window closed is dropped with the window.

Sinks are written per micro-batch through ``foreachBatch`` into a folder
named after the batch id, overwritten on replay, so restarting from a
checkpoint never adds a second copy of a batch.
"""
