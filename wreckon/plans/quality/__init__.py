"""Data quality audits for the inputs."""
