"""The registry's jobs and reports, composed from operators."""
