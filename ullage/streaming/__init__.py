"""Streaming jobs that incrementally update tables as input files arrive.

Samples can arrive days late and must still be processed, so no watermark is set. State is stored in
tables alongside the output instead, and each micro-batch recomputes only the affected keys and
dates. State tables are partitioned by date and key bucket. A row that remains valid until it is
superseded is partitioned by its successor's date, so a batch never reads partitions older than its
own earliest date.
Every step is idempotent, so a stopped job can resume from its checkpoint.
"""
