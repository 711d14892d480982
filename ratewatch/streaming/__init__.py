"""Structured Streaming jobs over delivered message batches.

Every stateful stream writes through :class:`VersionedSink`: each micro-batch's updated rows
go to their own ``batch_id=<n>`` folder, written with overwrite, so a replayed batch (after a
failure between the write and the checkpoint commit) replaces its own output instead of
counting twice. Readers take the highest batch id per key."""
