"""Data sources: web services, the raw zone and stored input tables."""

# Override the file stream defaults, which ignore files more than a week older than the newest and process the entire
# backlog in one micro-batch.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(1 << 40)}
