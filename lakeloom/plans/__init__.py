"""Multi-stage jobs that write entire lakehouse layers."""
