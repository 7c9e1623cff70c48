"""Entity builds, release runs, dashboards and reports."""
