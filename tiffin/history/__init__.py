"""Change history from the change feeds, including versions that staging upserts overwrite."""
