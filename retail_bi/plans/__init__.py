"""The jobs as DataFrame plans: staging, loads, views, reports, checks."""
