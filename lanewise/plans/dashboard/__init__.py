"""Dashboard datasets: KPI views, per-page measures and time-series trends."""
