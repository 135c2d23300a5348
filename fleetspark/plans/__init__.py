"""Multi-step plans: writing outputs and snapshots, scheduled report refreshes, dashboards and the
nightly application of the request log."""
