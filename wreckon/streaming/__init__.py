"""Structured Streaming jobs that update results as new files land in the table folders.

Reports can arrive arbitrarily late and must still be counted exactly once, so no stream has a
watermark. State therefore grows with the number of distinct keys and is kept on disk in RocksDB.

Each job stores its checkpoint and result under `output_dir`, and resumes from the checkpoint when
restarted with the same folder. It returns the stored result once it has caught up.
"""
