"""Standing jobs on Structured Streaming.

Each job keeps its progress in a checkpoint folder and writes every
micro-batch under a folder named by the batch id, so a replayed batch
overwrites its own output and a restart resumes where the last committed
batch ended.
"""
