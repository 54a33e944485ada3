"""Long-running streaming jobs over file sources.

Devices upload days late and gateways deliver duplicates, so these jobs never drop rows behind a watermark.
Each job writes to a table that stays readable while it runs, and every step is idempotent, so it can be
retried after a crash.
"""
