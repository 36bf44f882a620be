"""Extract jobs that load source rows into the staging layer unchanged."""
