"""DataFrame → DataFrame transforms of the audit and telemetry pipelines."""
