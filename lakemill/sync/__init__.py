"""Run sync jobs, individually or in batches, and log their results."""
