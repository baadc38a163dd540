"""Structured Streaming jobs that update tables incrementally as sales files arrive.

Late data is always accepted, so there is no watermark for evicting state. State that grows with
the number of items is therefore stored in the output tables rather than on the executors.
Each micro-batch is merged into the affected partitions and committed with its batch ID,
which makes replays idempotent.
"""
