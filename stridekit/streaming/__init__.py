"""Structured Streaming and incremental jobs. Progress and running state live in
checkpoints under a shared folder, so a stopped job restarts without loss or duplicates."""
